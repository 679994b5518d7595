"""Personal data in texts: plain patterns, and candidates judged by weak labelers.

Plain kinds, found leftmost and without overlaps: ``email``, ``ip`` (four parts
of at most 255), ``card`` (14 to 19 digits that pass the Luhn check) and
``phone`` (an international number of 10 to 15 digits).

Judged kinds are ambiguous by their form alone: ``person`` (capitalised words),
``national_id``, ``local_phone`` and ``account`` (an international bank account
number). Three labelers vote on each candidate or abstain: its structure, a
gazetteer, and the words before it. Nobody labels by hand: expectation
maximisation over the counts of all vote patterns estimates how reliable each
labeler is for each kind, and gives every pattern a probability. A logistic
classifier learns these over the votes and the form of the candidate, and its
verdict decides which candidates are reported.

Texts are searched with SQL functions alone. The driver sees one count for each
combination of votes and form, of which there are a few hundred whatever the
size of the table. The patterns never scan a run of characters twice, so their
time grows with the length of a text and not with its square.

Offsets count code points, the end is exclusive. Defined cases: a null text is
empty and has no spans; repeated rows are judged alike and each is returned;
spans of different kinds may overlap; an empty table gives no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.llm.text import stored

PLAIN_KINDS = ("email", "ip", "card", "phone")
JUDGED_KINDS = ("person", "national_id", "local_phone", "account")
KINDS = (*PLAIN_KINDS, *JUDGED_KINDS)

# A repeat that could match a run from its middle starts at the run's start, or
# where the last match ended (\G).
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "person": r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}++(?:\x20(?:\p{Lu}\.\x20)?\p{Lu}\p{Ll}++){1,3}(?![\p{L}\p{N}])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "local_phone": r"(?<![0-9+.-])(?<!\+[0-9]{1,3}[\x20-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
}
# Text that every match holds; texts without it are not searched.
_HINTS = {"email": "@", "phone": "+"}

_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# Frequent given names in several languages.
GIVEN_NAMES = (
    "james mary john patricia robert jennifer michael linda william elizabeth david barbara richard susan joseph "
    "jessica thomas sarah charles karen daniel nancy matthew lisa anthony mark paul steven andrew peter anna maria "
    "jose juan carlos luis ana carmen jean pierre michel marie sophie claire hans klaus wolfgang ursula giovanni "
    "marco giulia ahmed mohammed fatima ali wei li yuki ivan olga"
).split()
# Countries whose banks use international account numbers.
ACCOUNT_COUNTRIES = (
    "AD AE AL AT AZ BA BE BG BH BR CH CR CY CZ DE DK DO EE ES FI FR GB GE GI GR HR HU IE IL IS IT JO KW KZ LB LI LT "
    "LU LV MC MD ME MK MT MU NL NO PK PL PS PT QA RO RS SA SE SI SK SM TN TR UA"
).split()
# Words that announce a value of each kind shortly before it.
CUES = {
    "person": "mr|mrs|ms|miss|dr|prof|dear|name|contact|signed|patient|customer|employee|sincerely",
    "national_id": "ssn|social security|national id|tax id|insurance number",
    "local_phone": "tel|phone|telephone|call|fax|mobile|cell|contact",
    "account": "iban|account|bank|konto|transfer",
}
_CONTEXT = 40

# The labelers' votes for a kind, and what the estimates may be at most and at
# least: a labeler finds most of the true candidates and few of the others, so a
# lone vote against two others never wins, however large a table without any
# personal data is.
LABELERS = ("structure", "gazetteer", "context")
_FOUND, _FALSE, _SHARE = (0.6, 0.99), (0.01, 0.4), (0.0001, 0.5)


def _matches(text: Column, kind: str) -> Column:
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    return F.when(text.contains(_HINTS[kind]), found) if kind in _HINTS else found


def _candidates(docs: DataFrame) -> DataFrame:
    """One row per match with its place, and one without a kind for a text that has none.

    The pieces between the matches give the places: a match starts where the
    pieces and matches before it end.
    """
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    searched = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text", *(_matches(F.col("text"), k).alias(k) for k in KINDS)
    )

    def pieces(number: int, kind: str) -> Column:
        between = F.split("text", PATTERNS[kind], -1)
        found = F.transform(
            F.arrays_zip(F.col(kind).alias("match"), F.slice(between, F.lit(1), F.size(kind)).alias("piece")),
            lambda x: F.struct(
                F.lit(number).alias("kind"),
                x["match"].alias("match"),
                F.length(x["piece"]).alias("gap"),
                F.right(x["piece"], F.lit(_CONTEXT)).alias("before"),
            ),
        )
        none = F.array().cast("array<struct<kind:int,match:string,gap:int,before:string>>")
        return F.when(F.size(kind) > 0, found).otherwise(none)

    found = searched.select("row", "doc_id", F.concat(*(pieces(i, k) for i, k in enumerate(KINDS))).alias("found"))
    rows = found.select("row", "doc_id", F.posexplode_outer("found").alias("place", "m")).select(
        "row", "doc_id", "place", "m.*"
    )
    in_order = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("gap").cast("long") + F.length("match")).over(in_order)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))


def _is_plain(kind: Column, match: Column) -> Column:
    """Whether a match of a plain kind holds what it must."""
    digits = F.regexp_replace(match, "[^0-9]+", "")
    return (
        F.when(kind == KINDS.index("email"), True)
        .when(kind == KINDS.index("ip"), match.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"))
        .when(kind == KINDS.index("card"), F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .when(kind == KINDS.index("phone"), F.length(digits).between(10, 15))
        .otherwise(False)
    )


def _account_remainder(match: Column) -> Column:
    """The account number, letters as numbers and its start moved behind, modulo 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    value = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(
        F.split(moved, ""), F.lit(0), lambda rest, c: (rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97
    )


def _votes(kind: Column, match: Column, before: Column) -> dict[str, Column]:
    """Each labeler's vote: 1 for personal data, 0 against it, 2 for no opinion."""
    is_kind = {k: kind == KINDS.index(k) for k in JUDGED_KINDS}
    names = rf"(?i)(?:^|\x20)(?:{'|'.join(GIVEN_NAMES)})(?:\x20|$)"
    structure = (
        F.when(is_kind["person"], match.rlike(r"^\S+(?:\x20\p{Lu}\.)?(?:\x20\S{2,}){1,2}$"))
        .when(is_kind["national_id"], ~match.rlike("^(?:000|666|9)|-00-|-0000$"))
        .when(is_kind["local_phone"], match.rlike(r"^\(?[2-9][0-9]{2}\)?.[2-9]"))
        .when(is_kind["account"], _account_remainder(match) == 1)
    )
    gazetteer = F.when(is_kind["person"], match.rlike(names)).when(
        is_kind["account"], F.left(match, F.lit(2)).isin(*ACCOUNT_COUNTRIES)
    )
    # A title may be part of the match itself.
    around = F.concat(before, F.when(is_kind["person"], match).otherwise(F.lit("")))
    context = F.lit(None).cast("boolean")
    for k in JUDGED_KINDS:
        context = F.when(is_kind[k], around.rlike(rf"(?i)(?:^|[^\p{{L}}])(?:{CUES[k]})(?:[^\p{{L}}]|$)")).otherwise(context)
    return {n: F.coalesce(v.cast("int"), F.lit(2)) for n, v in zip(LABELERS, (structure, gazetteer, context))}


def estimate_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that candidates with each pattern of votes are personal data.

    Expectation maximisation: the probabilities follow from how often each
    labeler finds true candidates and others, and these from the probabilities.
    """
    within = lambda x, limits: min(max(x, limits[0]), limits[1])
    share, found, false = 0.1, [0.8] * len(LABELERS), [0.1] * len(LABELERS)
    chances: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in patterns:
            yes, no = share, 1 - share
            for vote, f, e in zip(votes, found, false):
                if vote != 2:
                    yes, no = yes * (f if vote else 1 - f), no * (e if vote else 1 - e)
            chances[votes] = yes / (yes + no)
        true = {v: n * chances[v] for v, n in patterns.items()}
        other = {v: n - true[v] for v, n in patterns.items()}
        share = within(sum(true.values()) / sum(patterns.values()), _SHARE)
        for i in range(len(LABELERS)):
            for rates, weights, limits in ((found, true, _FOUND), (false, other, _FALSE)):
                told = sum(w for v, w in weights.items() if v[i] != 2)
                if told > 0:
                    rates[i] = within(sum(w for v, w in weights.items() if v[i] == 1) / told, limits)
    return chances


def fit_classifier(rows: list[tuple[tuple[str, ...], float, float]], rounds: int = 400) -> dict[str, float]:
    """Weights of a logistic model over (features, probability, number of candidates).

    Counts enter by their logarithm, so that frequent noise doesn't outweigh
    everything else.
    """
    weights = {f: 0.0 for features, _, _ in rows for f in features}
    sizes = [math.log1p(n) for _, _, n in rows]
    for _ in range(rounds):
        slopes, seen = dict.fromkeys(weights, 0.0), dict.fromkeys(weights, 1.0)
        for (features, chance, _), size in zip(rows, sizes):
            miss = chance - 1 / (1 + math.exp(-sum(weights[f] for f in features)))
            for f in features:
                slopes[f] += size * miss
                seen[f] += size
        weights = {f: w + 2 * slopes[f] / seen[f] for f, w in weights.items()}
    return weights


def _features(kind: int, votes: tuple[int, ...], form: int) -> tuple[str, ...]:
    """Every vote counts for its own kind; the form is shared by the kinds."""
    return (f"{kind}", f"form {form}", *(f"{kind} {name} {vote}" for name, vote in zip(LABELERS, votes)))


def accepted_evidence(counts: list[tuple[int, tuple[int, ...], int, int]]) -> list[tuple[int, tuple[int, ...], int]]:
    """The (kind, votes, form) that the classifier takes for personal data, from (kind, votes, form, candidates)."""
    chances = {}
    for kind in {k for k, _, _, _ in counts}:
        patterns: dict[tuple[int, ...], int] = {}
        for k, votes, _, n in counts:
            if k == kind:
                patterns[votes] = patterns.get(votes, 0) + n
        chances[kind] = estimate_reliability(patterns)
    rows = [(_features(k, votes, form), chances[k][votes], n) for k, votes, form, n in counts]
    weights = fit_classifier(rows)
    return [
        (k, votes, form) for (k, votes, form, _), (features, _, _) in zip(counts, rows)
        if sum(weights[f] for f in features) > 0
    ]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row: counts of the plain kinds, their digest, and all spans as text."""
    kind, match = F.col("kind"), F.col("match")
    votes = _votes(kind, match, F.col("before"))
    # Whether a sentence may start here, as capitals there mean little.
    form = F.col("before").rlike(r"(?:^|[.!?\n]\s*)$").cast("int")
    code = lambda k, v, f: ((k * 3 + v[0]) * 3 + v[1]) * 6 + v[2] * 2 + f
    evidence = code(kind, [votes[n] for n in LABELERS], form)
    judged = kind >= len(PLAIN_KINDS)
    found = stored(
        _candidates(docs).select(
            "row", "doc_id", "kind", "start", "end", F.when(judged, evidence).alias("evidence"),
            _is_plain(kind, match).alias("is_plain"),
        ),
        "personal-data",
    )
    seen = {
        code(k, (a, b, c), f): (k, (a, b, c), f)
        for k in range(len(PLAIN_KINDS), len(KINDS)) for a in range(3) for b in range(3) for c in range(3) for f in range(2)
    }
    counts = [(*seen[r.evidence], r["count"]) for r in found.filter("evidence is not null").groupBy("evidence").count().collect()]
    accepted = [code(*e) for e in accepted_evidence(counts)]
    reported = F.col("is_plain") | F.coalesce(F.col("evidence").isin(accepted), F.lit(False))
    spans = F.array_sort(F.collect_list(F.when(reported, F.struct("start", "kind", "end"))))
    names = F.array(*map(F.lit, KINDS))
    joined = lambda s: F.array_join(
        F.transform(s, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ","
    )
    plain = F.filter("found", lambda x: x["kind"] < len(PLAIN_KINDS))
    return found.groupBy("row", "doc_id").agg(
        *(F.count_if(F.col("is_plain") & (kind == i)).alias(f"n_{k}") for i, k in enumerate(PLAIN_KINDS)),
        spans.alias("found"),
    ).select(
        "doc_id", *(f"n_{k}" for k in PLAIN_KINDS), F.sha2(joined(plain), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
