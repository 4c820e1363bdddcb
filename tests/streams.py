"""Helpers for running streaming jobs one input batch at a time."""

from pathlib import Path

from tests.builders import table
from tests.compare import collect_rows
from tiltbook.sources.tables import append_and_stream, read_or_empty
from tiltbook.streaming.runner import Runner


def delete_last_commit(runner, query_name):
    """Delete the last checkpoint commit to simulate a crash after the write, so the batch is replayed on restart."""
    commits_dir = Path(runner.checkpoint, query_name, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def collect_output_per_run(spark, tmp_path, transform, input_batches):
    """Restart the stream for each batch of book events and return the rows appended by each run."""
    runner, previous_rows, output_per_run = Runner(f"{tmp_path}/checkpoint"), [], []
    for rows in input_batches:
        stream_df = transform(
            append_and_stream(table(spark, "book_events", rows), f"{tmp_path}/inbox")
        )
        runner.to_table(stream_df, "result", f"{tmp_path}/result")
        written_rows = collect_rows(
            read_or_empty(spark, f"{tmp_path}/result", stream_df.schema)
        )
        assert len(set(written_rows)) == len(written_rows)
        output_per_run.append(
            sorted(row for row in written_rows if row not in previous_rows)
        )
        previous_rows = written_rows
    return output_per_run
