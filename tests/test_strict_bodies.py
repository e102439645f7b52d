"""Bodies that are not exactly one JSON object, and line ends that only some patterns know."""

from __future__ import annotations

import pytest

from tidewater.functions.text import split_tokens
from tidewater.sources.behavior import decode_behavior
from tidewater.sources.clicks import decode_clicks

TIME = '"timestamp":"02-03-2026 01:00:00:000"'
# Made up for the test: deliberately broken messages.
BAD_CLICKS = [
    None, "", "garbage", "{}", f'{{{TIME},"page":5}}', f'{{{TIME},"page":{{"a":1}}}}', f'{{{TIME},"page":"a"}} x',
    f"{{{TIME}}}{{{TIME}}}", f"{{{TIME}}},{{{TIME}}}", "{'timestamp':'02-03-2026 01:00:00:000'}", f"[{{{TIME}}}]",
    '{"timestamp":"soon","page":"a"}', f'{{{TIME},"page":"a"', f"{{{TIME}}}]", f"{{{TIME}}}] junk", f"{{{TIME}}}}}", f'{{{TIME}}},"end":1',
]


@pytest.mark.parametrize("body", BAD_CLICKS)
def test_bad_click_fails_a_job_that_reads_no_decoded_column(spark, body):
    feed = spark.createDataFrame([(1, body)], "msg_offset long, body string")
    with pytest.raises(Exception, match="undecodable click message at offset 1"):
        decode_clicks(feed).groupBy("msg_offset").count().collect()


def test_behaviour_load_skips_what_is_no_object(spark):
    bodies = ['{"user_id":1,"item_id":2}', '{"user_id":1} tail', "{'user_id':1}", "[1]", "5", "", None, '{"user_id":"1"}]', '{"user_id":"1"}] junk', '{}}', '{"user_id":"12\\n","item_id":" 3 "}']
    feed = spark.createDataFrame(list(enumerate(bodies)), "msg_offset long, body string")
    got = decode_behavior(feed).select("msg_offset", "user_id", "item_id").collect()
    assert sorted(map(tuple, got)) == [(0, 1, 2), (10, None, 3)]


@pytest.mark.parametrize("sign", ["\u0085", "\u2028", "\u2029"])
def test_other_line_ends_are_tokens(spark, sign):
    row = spark.createDataFrame([(f"a {sign}",)], "line string").select(split_tokens("line").alias("t")).first()
    assert row.t == ["a", sign]
