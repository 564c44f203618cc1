from halfstar.sources.archive_folders import ArchiveFolder
from tests.helpers import counting_rows, collect_sorted_rows, make_zip


def test_many_small_archives_share_tasks(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "4m")
    n_files = 40 * spark.sparkContext.defaultParallelism
    lines = [(archive_id, f"{archive_id}::1::3::0") for archive_id in range(n_files)]
    for archive_id, line in lines:
        (tmp_path / f"{archive_id}.zip").write_bytes(make_zip({"ratings.dat": line}))
    with counting_rows(spark) as metrics:
        folder = ArchiveFolder(spark, str(tmp_path))
        unpacked = folder.unpack(folder.files())
    assert metrics.tasks < n_files / 2
    assert collect_sorted_rows(unpacked.lines(), "archive_id", "line") == lines
