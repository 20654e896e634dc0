"""Line numbers of archived feed files, however Spark cuts the files."""

from wakewatch.plans.jobs import ingest_feed_files
from wakewatch.sources.streams import text_feed


def line(k):
    return f"{227000000 + k % 3},0,-128,{k % 20}.5,90.0,91,-4.5,48.3,{1759276800 + k}"


def test_numbers_do_not_depend_on_the_cuts(spark, tmp_path):
    # Made-up files: equal lines, carriage returns, headers, empty and unreadable lines.
    days = {"2025-10-01": [line(k // 2) for k in range(900)], "2025-10-02": ["mmsi,status", line(1) + "\r", "", line(1), line(1), "x" * 3000, line(2)], "2025-10-03": []}
    (tmp_path / "in").mkdir()
    for day, lines in days.items():
        (tmp_path / "in" / f"feed-{day}.txt").write_text("".join(f"{text}\n" for text in lines), newline="")
    expected = sorted((day, k, int(text.split(",")[8])) for day, lines in days.items() for k, text in enumerate(lines) if text.count(",") == 8)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "4000b", "977b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = ingest_feed_files(spark, str(tmp_path / "in"), str(tmp_path / size))
            assert sorted((str(r.day), r.line_no, r.ts) for r in found.collect()) == expected
            run = next((tmp_path / size).iterdir())
            rejects = spark.read.parquet(f"{run}/quarantine").collect()
            assert sorted((str(r.day), r.line_no, r.reason) for r in rejects) == [("2025-10-02", 0, "field_count"), ("2025-10-02", 2, "field_count"), ("2025-10-02", 5, "field_count")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_equal_lines_of_a_watched_file_stay_apart(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("same\nsame\n\nlast")
    (tmp_path / "in" / "b.txt").write_text("same\n")
    stream = text_feed(spark, str(tmp_path / "in"), "ais.raw")
    query = stream.writeStream.format("memory").queryName("watched").trigger(availableNow=True).start()
    query.awaitTermination()
    rows = spark.table("watched").collect()
    assert sorted(r.line for r in rows) == ["", "last", "same", "same", "same"] and len({r.msg_id for r in rows}) == 5
