"""Built-in catalogue of short public licence texts and standard notices, keyed by SPDX id.

Long licences are stored as digests. `licences.read_catalogue` builds a larger catalogue from a directory of texts.
"""

from collections.abc import Iterator
from itertools import product

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE.
"""
BSD_3_CLAUSE = _BSD_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER

_APACHE_NOTICE_INTRO = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_APACHE_NOTICE_BODY = """
    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.
"""

_GPL_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version.
"""

_MPL_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_ALL_RIGHTS_RESERVED = "All rights reserved."

# SPDX id -> (category, name aliases, full texts).
_LICENCES = {
    "MIT": ("permissive", ["MIT License", "MIT License (MIT)"], [MIT]),
    "ISC": (
        "permissive",
        ["ISC License"],
        [_ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER],
    ),
    "0BSD": ("permissive", ["BSD Zero Clause License"], [_ISC_GRANT + _ISC_DISCLAIMER]),
    "BSD-2-Clause": (
        "permissive",
        ["BSD 2-Clause License"],
        [_BSD_CLAUSES + _BSD_DISCLAIMER],
    ),
    "BSD-3-Clause": ("permissive", ["BSD 3-Clause License"], [BSD_3_CLAUSE]),
    "Apache-2.0": (
        "permissive",
        ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
        [_APACHE_NOTICE_INTRO, _APACHE_NOTICE_INTRO + _APACHE_NOTICE_BODY],
    ),
    "Artistic-1.0-Perl": ("permissive", ["Perl Artistic License"], []),
    "MPL-1.1": (
        "copyleft",
        ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"],
        [],
    ),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
        [_MPL_NOTICE],
    ),
    "GPL-1.0-only": (
        "copyleft",
        ["GNU General Public License, version 1", "GPLv1"],
        [],
    ),
    "GPL-2.0-only": (
        "copyleft",
        ["GNU General Public License, version 2", "GPLv2"],
        [],
    ),
    "GPL-2.0-or-later": ("copyleft", [], [_GPL_NOTICE.format(2)]),
    "GPL-3.0-only": (
        "copyleft",
        ["GNU General Public License, version 3", "GPLv3"],
        [],
    ),
    "GPL-3.0-or-later": ("copyleft", [], [_GPL_NOTICE.format(3)]),
    "LGPL-2.0-only": (
        "copyleft",
        ["GNU Library General Public License, version 2", "LGPLv2"],
        [],
    ),
    "LGPL-2.1-only": (
        "copyleft",
        ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
        [],
    ),
    "LGPL-3.0-only": (
        "copyleft",
        ["GNU Lesser General Public License, version 3", "LGPLv3"],
        [],
    ),
    "AGPL-3.0-only": (
        "copyleft",
        ["GNU Affero General Public License, version 3", "AGPLv3"],
        [],
    ),
    "GFDL-1.2-only": ("copyleft", ["GNU Free Documentation License, version 1.2"], []),
    "GFDL-1.3-only": ("copyleft", ["GNU Free Documentation License, version 1.3"], []),
    "CC0-1.0": ("public_domain", ["CC0 1.0 Universal"], []),
    "CC-BY-4.0": (
        "permissive",
        ["Creative Commons Attribution 4.0 International License"],
        [],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["Creative Commons Attribution-ShareAlike 4.0 International License"],
        [],
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        ["Creative Commons Attribution-NonCommercial 4.0 International License"],
        [],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        ["Creative Commons Attribution-NoDerivatives 4.0 International License"],
        [],
    ),
}

# `licences.canonical_digest` of the full texts that Debian ships as its common licences.
_FULL_TEXT_DIGESTS = {
    "Apache-2.0": "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
    "Artistic-1.0-Perl": "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    "CC0-1.0": "6732d34039e50913eef13669b48f1056c8ed6b225729fe13c773598b482b55ea",
    "GFDL-1.2-only": "addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663",
    "GFDL-1.3-only": "1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47",
    "GPL-1.0-only": "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926",
    "GPL-2.0-only": "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367",
    "GPL-3.0-only": "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6",
    "LGPL-2.0-only": "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    "LGPL-2.1-only": "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    "LGPL-3.0-only": "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    "MPL-1.1": "e674dc41ee9954c0ed158db59e09bf76e571077f12ba472c9f24ff0bda4ef152",
    "MPL-2.0": "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",
}

# Digests of the same texts up to "END OF TERMS AND CONDITIONS", since many copies omit the appendix.
_TERMS_DIGESTS = {
    "Apache-2.0": "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
    "GPL-1.0-only": "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911",
    "GPL-2.0-only": "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370",
    "GPL-3.0-only": "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0",
    "LGPL-2.0-only": "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    "LGPL-2.1-only": "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
}

# A one-line notice consists of a subject, a verb, an article and a licence name or id.
_SUBJECTS = ("", "This work is", "This project is", "This software is")
_VERBS = ("licensed under", "released under", "distributed under")
_ARTICLES = ("", "the", "a")


def iter_known_texts() -> Iterator[tuple[str, str, str]]:
    """Yield `(licence_id, category, text)` for notices and for licence texts with and without a heading."""
    yield "LicenseRef-All-Rights-Reserved", "restricted", _ALL_RIGHTS_RESERVED
    for licence_id, (category, names, texts) in _LICENCES.items():
        yield licence_id, category, f"SPDX-License-Identifier: {licence_id}"
        for notice_parts in product(_SUBJECTS, _VERBS, _ARTICLES, [licence_id, *names]):
            yield licence_id, category, " ".join(notice_parts)
        titles = ["", *names, *(f"The {name}" for name in names)]
        for text_parts in product(titles, ("", _ALL_RIGHTS_RESERVED), texts):
            yield licence_id, category, "\n".join(text_parts)


def iter_known_digests() -> Iterator[tuple[str, str, str]]:
    """Yield `(licence_id, category, digest)` for the long licences."""
    for licence_id, digest in (*_FULL_TEXT_DIGESTS.items(), *_TERMS_DIGESTS.items()):
        category, _, _ = _LICENCES[licence_id]
        yield licence_id, category, digest
