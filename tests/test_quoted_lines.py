"""Tests for multiline records in files longer than one block of lines."""

from kitroom.operators.quoted_lines import join_quoted_lines
from kitroom.scratch import materialize
from tests.shuffles import capture_scratch_plans, count_shuffles_with_column
from tests.support import assert_same_rows, make_df, line


def test_quotes_are_tracked_across_blocks_and_only_quoted_lines_are_shuffled(
    spark, monkeypatch
):
    newlines_by_line_no = {62: 1, 127: 1, 130: 200, 383: 64}
    lines, expected = ["header"], []
    while len(lines) < 600:
        line_no = len(lines) + 1
        record = line(
            '"Made' + "\nup" * newlines_by_line_no.get(line_no, 0) + f' {line_no}"'
        )
        expected.append({"file_name": "a.csv", "line_no": line_no, "line": record})
        lines += record.split("\n")
    rows = [
        ("a.csv", line_no, text, "\n") for line_no, text in enumerate(lines, start=1)
    ]
    schema = "file_name string, line_no bigint, line string, line_end string"
    lines_df = materialize(make_df(spark, schema, rows))
    plans = capture_scratch_plans(monkeypatch)
    assert_same_rows(join_quoted_lines(lines_df), expected)
    assert count_shuffles_with_column("line", *plans) == 1
