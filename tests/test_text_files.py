"""Line numbers of plain text files that Spark reads in many blocks."""

from panewise.plans import orders
from panewise.sources.text_files import numbered_lines


def test_lines_keep_their_number_across_blocks(spark, tmp_path):
    # Made-up lines: empty ones, repeated ones, and one with a carriage return inside.
    texts = {f"hour={h}": [("x" * (i * h % 97)) if i % 5 else "a\rb" for i in range(300)] for h in (1, 2, 3)}
    for folder, lines in texts.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "log.txt").write_bytes("".join(f"{line}\n" for line in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = {(r["hour"], r["line_no"]): r["line"] for r in numbered_lines(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(int(folder[5:]), i): line for folder, lines in texts.items() for i, line in enumerate(lines, 1)}


def test_order_events_and_rejects_from_text(spark, tmp_path):
    (tmp_path / "text" / "hour=10").mkdir(parents=True)
    (tmp_path / "text" / "hour=10" / "log.txt").write_text("5,create,,36001\n\n5,pay,t,36002\n5,pay,t,36002\nnone\n")
    out = str(tmp_path / "out")
    events = orders.order_events_from_text(spark, str(tmp_path / "text"), out)
    assert [(r["line_no"], r["event_type"]) for r in events.orderBy("line_no").collect()] == \
        [(1, "create"), (3, "pay"), (4, "pay")]
    assert {r["seq"]: r["line"] for r in spark.read.parquet(f"{out}/rejects").collect()} == {2: "", 5: "none"}
