"""Plain Parquet exports of stored tables, for tools that read directly from a path."""

import uuid

from pyspark.sql import DataFrame

from riskloom.sources.storage import Location


def export_table(rows: DataFrame, folder: str, name: str) -> None:
    """Export ``rows`` as Parquet to ``folder/name``, replacing any previous export.

    The new files are fully staged before the target changes. The previous export is archived
    under ``folder/_replaced``. An interrupted export can be completed by rerunning it.
    """
    target = Location(rows.sparkSession, folder) / name

    def stage_and_archive(staging_dir: Location) -> None:
        rows.write.parquet(staging_dir.path)
        if target.exists():
            target.move_to(target.parent / f"_replaced/{name}-{uuid.uuid4().hex}")

    target.create_folder(stage_and_archive)
