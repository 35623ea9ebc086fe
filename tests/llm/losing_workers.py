"""Script that writes token files with task retries enabled, crashing each task's first attempt."""

import os
import sys

from pyspark import TaskContext

from quayside.llm.byte_level import LibraryEncoder
from quayside.llm.token_files import write_token_files
from quayside.session import build_session


class CrashingEncoder(LibraryEncoder):
    """Encoder that kills its worker process on a task's first attempt, after some shards are written."""

    calls = 0

    def encode(self, texts):
        self.calls += 1
        if self.calls == 4 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return LibraryEncoder.encode(self, texts)


if __name__ == "__main__":
    documents, folder, tokenizer = sys.argv[1:]
    spark = build_session(
        "local[2,2]", {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    )
    write_token_files(
        spark.read.parquet(documents),
        folder,
        CrashingEncoder(tokenizer),
        end_id=0,
        shard_tokens=100,
    )
