"""The Spark parse agrees with a plain-Python version of its rules on generated lines.

Every line here is made up from good and damaged fragments.
"""

import random
import re
from datetime import datetime

from pyspark.sql import functions as F

from edgetally.operators import requests as rq
from tests.builders import lines_df

TIME_SHAPE = re.compile(r"\d{1,2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}")


def python_parse(line: str, scope: str):
    """The nine checks, in order, written out directly."""
    if " REST.GET.OBJECT " not in line:
        return "not_get_object", None
    if '"' not in line:
        return "no_request", None
    request = line.split('"')[1] if line.count('"') >= 1 else ""
    tokens = request.rstrip(" ").split(" ")
    if len(tokens) != 3 or tokens[1] == "":
        return "bad_request", None
    head = line.split('"')[0]
    if "[" not in head:
        return "no_ts_open", None
    if "]" not in head:
        return "no_ts_close", None
    if head.index("]") < head.index("["):
        return "ts_reversed", None
    text = head[head.index("[") + 1 : head.index("]")]
    try:
        if not TIME_SHAPE.fullmatch(text):
            raise ValueError(text)
        ts = datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z")
    except ValueError:
        return "bad_timestamp", None
    asset = tokens[1][1:]
    if scope not in asset:
        return "out_of_scope", None
    at = line.find('HTTP/1.1"')
    status = line[at + 10 : at + 13] if at >= 0 else ""
    if at < 0 or not re.fullmatch(r"[0-9]{3}", status):
        return "bad_status", None
    return None, (tokens[0], asset, int(ts.timestamp()), int(status))


def generated_lines(n: int, seed: int = 7):
    rnd = random.Random(seed)
    months = ["Jan", "feb", "MAR", "Apr", "jun", "Jul", "AUG", "Sep", "Oct", "Nov", "Dec", "Foo"]
    times = [
        lambda: f"{rnd.randint(1, 28):0{rnd.choice([1, 2])}d}/{rnd.choice(months)}/2025:"
        f"{rnd.randint(0, 23):02d}:{rnd.randint(0, 59):02d}:{rnd.randint(0, 59):02d} {rnd.choice(['+', '-'])}0{rnd.randint(0, 9)}00",
        lambda: "bad-date",
        lambda: "31/Feb/2025:10:00:00 +0000",
        lambda: "05/Jun/2025:1:00:00 +0000",
        lambda: "05/Jun/2025:10:00:00 +01:00",
        lambda: "05/Jun/25:10:00:00 +0000",
        lambda: "30/Jun/2025:24:00:00 +0000",
    ]
    uris = ["/site/js/a.js", "/other/a.js", "/mirror/site/a.js", "/site/a%20b.js?v=1", "/", "", "/SITE/x.js", "/site/é.css"]
    methods = ["GET", "HEAD", "", "get"]
    protocols = ["HTTP/1.1", "HTTP/1.0", "HTTP/2.0", "HTTP/1.1   ", "HTTP/1.1 extra"]
    statuses = ["200", "304", "404", "500", "-", "abc", "20", "2000"]
    operations = ["REST.GET.OBJECT", "REST.GET.OBJECT", "REST.HEAD.OBJECT", "REST.GET.OBJECTS", "BATCH.DELETE.OBJECT"]
    out = []
    for _ in range(n):
        time = rnd.choice(times[:1] * 6 + times[1:])()
        stamp = rnd.choice([f"[{time}]"] * 8 + [time + "]", "[" + time, f"]{time}[", time])
        client = rnd.choice(["192.0.2.1 ", "", "- "])
        request = f"{rnd.choice(methods)} {rnd.choice(uris)} {rnd.choice(protocols)}"
        quoted = rnd.choice([f'"{request}"'] * 8 + [request, f'"{request}', '""'])
        line = (
            f"owner bucket {stamp} {client}requester R1 {rnd.choice(operations)} key "
            f"{quoted} {rnd.choice(statuses)} - 512 512 9 8 \"-\" \"agent\" -"
        )
        if rnd.random() < 0.05:
            line = '"' + line
        if rnd.random() < 0.03:
            line = line[: rnd.randint(0, len(line))]
        out.append(line)
    return out


def test_parse_matches_the_rules_on_generated_lines(spark):
    lines = generated_lines(3000)
    annotated = rq.annotate_lines(lines_df(spark, lines), "site/").select(
        "line", "reason", "request_type", "asset", F.unix_seconds("ts").alias("t"), "status_code"
    )
    got = {}
    for row in annotated.collect():
        fields = None if row.reason else (row.request_type, row.asset, row.t, row.status_code)
        got.setdefault(row.line, (row.reason, fields))
    reasons = set()
    for line in lines:
        expected = python_parse(line, "site/")
        assert got[line] == expected, line
        reasons.add(expected[0])
    assert len(reasons) == 10  # every reject reason and kept lines occur
