"""Exactly-once file ingestion: a write-ahead ledger records each load's files before it is written."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from firmlink.sinks.tables import Table


def iter_pending_loads(
    source_files: DataFrame, ledger: Table, table: Table, kind: str = "files"
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the label and ``source_files`` rows of each load not yet committed to ``table``.

    The caller must write each load to ``table`` under its label before requesting the next. A restart
    then replays exactly the interrupted load, even if more files have landed since. The initial
    load is yielded even if it is empty, so that the table gets created.
    """
    for label in ledger.labels()[-1:]:
        if label not in table.labels():
            yield label, ledger.read_load(label)
    new_files = ledger.missing(source_files, source_files.columns, kind)
    if not ledger.exists() or not new_files.isEmpty():
        label = ledger.next_label(kind)
        yield label, ledger.append(new_files, label)
