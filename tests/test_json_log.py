"""Reading single lines of the request log; all lines are made up for the test, most of them broken on purpose."""

from __future__ import annotations

import os

from marquee.sources.json_log import read_json_log

GOOD = ['{"seq": 1, "kind": "sell_tickets", "seat_ids": [], "buyer": "Ana\\tß 5: x"}', '{"seq": 4611686018427387905, "ts": "2026-01-02T03:04:05.000006"}',
        '  {"delta": null, "other": [1, {"buyer": 5}]}  ', "{}"]
BAD = ['{"seq": 1', '{"seq": "1"}', '{"buyer": 5}', '{"seat_ids": ["x"]}', "[]", '[{"seq": 1}]', "null", "7", "", "no json", '{"seq": 1} {"seq": 2}', '{"seq": 1}, {"seq": 2}', '{"seq": 1}, null',
       '{"seq": 1.5}', '{"ts": "soon"}']


def test_lines_are_read_whole_or_kept_whole(spark, scratch):
    with open(os.path.join(scratch, "log.json"), "w") as f:
        f.write("\n".join(GOOD + BAD) + "\n")
    rows = read_json_log(spark, scratch).collect()
    assert sorted(r.line for r in rows if r.malformed) == sorted(BAD)
    found = [r for r in rows if not r.malformed]
    assert len(found) == len(GOOD) and all(r.line is None for r in found)
    assert {r.seq for r in found} == {1, 4611686018427387905, None}
    assert [(r.seat_ids, r.buyer) for r in found if r.seq == 1] == [([], "Ana\tß 5: x")]
    assert [r.ts.microsecond for r in found if r.ts] == [6]
