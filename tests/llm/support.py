"""Small test corpora and helpers. All text is synthetic."""

import random

from pyspark.sql import functions as F

from tests.support import make_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row document matches prediction counts score lang_pred spans data start node first repeat goes "
    "removed_lines host text_hash measures n_words kept digest reduced token_ids n_tokens profile shard"
).split()


def documents(spark, rows, schema="doc_id long, text string"):
    """Build a three-partition DataFrame with conflicting extra columns. Bare texts get their index as ID."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return (
        make_df(spark, schema, rows_with_ids)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    )


def collect_sorted_by_id(df):
    """Collect rows sorted by `doc_id` with nulls last, breaking ties on the remaining values."""
    return sorted(
        df.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0, repr(row))
    )


def random_text(seed, num_words, vocabulary=100_000):
    """Generate a reproducible string of `num_words` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


LONG_TEXT = "\n".join(random_text(line, 100) for line in range(3000))

EDGE_CASE_ROWS = [
    (0, None),
    (1, ""),
    (2, " \t\n\r"),
    (3, "naïve 東京 ภาษาไทย 🙂\0  x y"),
    (4, "a row that is there twice"),
    (4, "a row that is there twice"),
    (5, "one id"),
    (5, "two texts"),
    (6, LONG_TEXT),
    (7, "z" * 5000),
    (None, "no id"),
]
