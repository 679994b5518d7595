"""Filter orders, personal data and resampling against plain versions, on made-up tables with odd rows."""

import random
import time

import pytest
from pyspark.sql import functions as F

from edgetally.llm.filter_audit import audit_filter_orders, failed_filters, lattice_edges
from edgetally.llm.personal_data import KINDS, estimate_reliability, find_personal_data
from edgetally.llm.resampling import resample
from tests.llm import plain

STEP_COLUMNS = ("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                "toxic_lost", "shapley")


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def _documents():
    rng = random.Random(9)
    words = [f"w{i}" for i in range(300)] + ["The", "LOUD", "été", "中文", "50%", "a|b"]
    texts = [" ".join(rng.choices(words[: rng.choice([20, 300, 306])], k=rng.choice([0, 15, 210, 260]))) for _ in range(60)]
    texts += texts[:20] + [None, "", " \n", "X" * 300, "w " * 70_000, "é W" * 400, None]
    return [(i, t, rng.choice(["en", "fr", None, ""])) for i, t in enumerate(texts)]


def test_filter_orders_equal_running_every_order(spark):
    docs = _documents()
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 80, 2)] + [(1, None, None), (4, 1, 0), (999, 1, 1)]
    tables = (
        spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumns({"part": F.lit("x"), "failed": F.lit(1)}),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )
    audit = audit_filter_orders(failed_filters(*tables))
    assert _rows(audit, *STEP_COLUMNS) == plain.filter_steps(docs, labels)


def test_every_order_takes_one_edge_for_each_step():
    edges = lattice_edges(4)
    assert len(edges) == 4 * 2**3
    assert [sum(n for s, _, n in edges if s.bit_count() == step) for step in range(4)] == [24] * 4


# Made-up personal data in texts without any meaning.
PERSONAL = [
    None, "", "no data here", "a@b.cd@e.fg x_y%z@sub.host-1.org. and a@b", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.255",
    "4111 1111 1111 1111, 4111-1111-1111-1112 and 49927398716000", "été +1 (656) 555-6669*** +12 +1+44 20 7946 0958-",
    "中文 😀 a.b@c.de 10.0.0.1😀10.0.0.2", "1 2 3 4 5 6 7 8 9 0 1 2 3 4", "..@..a.b @a.b", "+1 656 555 6669" * 3,
]


def test_plain_personal_data(spark):
    rng = random.Random(4)
    parts = ["a", "b@c", ".", "d.e", "@", "1", "25", "255", ".", "-", " ", "+1", "(", ")", "4111111111111111", "é", "\n", "😀"]
    texts = PERSONAL + ["".join(rng.choices(parts, k=25)) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns(
        {"row": F.lit(1), "kind": F.lit("x"), "email": F.lit("y")}
    )
    columns = ("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    want = [(i, *found[:4], plain.sha256(found[4])) for i, t in enumerate(texts) for found in [plain.personal_data(t)]]
    assert _rows(find_personal_data(docs), *columns) == want


def test_judged_personal_data(spark):
    # Made-up people, numbers and prose.
    found = {
        0: ("Please contact Mary Jones today.", "person:15:25"),
        1: ("SSN: 123-45-6789", "national_id:5:16"),
        2: ("call (212) 555-0142 now", "local_phone:5:19"),
        3: ("IBAN GB82 WEST 1234 5698 7654 32", "account:5:32"),
    }
    rows = [(i, text) for i, (text, _) in found.items()] + [(i, found[i % 4][0]) for i in range(4, 40)]
    noise = ["Green Hills And Valleys", "part 000-00-0000 of it", "sum 123 456 7890", "code AB12 CDEF 1234 5678"]
    rows += [(100 + i, noise[i % 4]) for i in range(400)]
    got = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: got[i] for i in found} == {i: spans for i, (_, spans) in found.items()}
    assert {got[i] for i in got if i >= 100} == {""}


def test_noise_alone_never_becomes_personal_data():
    chances = estimate_reliability({(1, 0, 0): 1_000_000, (0, 0, 0): 2_000_000, (0, 0, 1): 300_000})
    assert max(chances.values()) < 0.5


@pytest.mark.parametrize("part", ["a", "1", "a@", "1.", "+1 ", "a@b.", "Aa ", "AB12 ", "1-"])
def test_long_texts_are_searched_in_linear_time(spark, part):
    docs = spark.createDataFrame([(1, part * 300_000)], "doc_id long, text string")
    begun = time.perf_counter()
    assert find_personal_data(docs).count() == 1
    assert time.perf_counter() - begun < 60


def test_resampling(spark):
    docs = [(i, text) for i, text, _ in _documents()]
    target = ["w1 w2 w3 The été", None, "w1 w1, W7"]
    tables = (
        spark.createDataFrame(docs, "doc_id long, text string").withColumns({"rank": F.lit(1), "score": F.lit("x")}),
        spark.createDataFrame([(t,) for t in target], "text string"),
    )
    for longest in (1, 3):
        drawn = resample(*tables, percent=30, longest=longest, buckets=500)
        found = sorted(map(tuple, drawn.select("doc_id", "n_features", "weight", "score", "rank").collect()), key=lambda r: r[0])
        assert found == plain.resampled(docs, target, 30, longest, 500)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filter_orders(failed_filters(docs, labels)).count() == 0
    assert find_personal_data(docs).count() == 0
    assert resample(docs, docs).count() == 0
    assert len(KINDS) == len(set(KINDS))
