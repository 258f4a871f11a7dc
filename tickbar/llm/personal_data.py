"""Personal data: fixed patterns, and number spans judged by weak labelers.

E-mail addresses, IP addresses, card numbers and international phone numbers
are found by pattern.  Other long numbers, personal names and places may be
personal too, and no labels exist for them, so several weak labelers vote on
each: a format pattern, a gazetteer of names and the words around it.  Expectation-maximisation over
the counts of each combination of votes estimates how reliable every labeler
is, and the estimates train a naive Bayes classifier of spans on their votes
and shape.

Everything that touches texts is SQL.  Only the counts of distinct vote and
shape combinations, whose number is fixed, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.llm.gazetteer import FIRST_NAMES, ORDINARY, PLACES, SURNAMES
from tickbar.session import WorkTables, materialize

JUDGED = ("number", "name", "place")
KINDS = ("email", "ip", "card", "phone", *JUDGED)

# Spark's regular expressions recurse for every repetition of a group, which
# a very long match would not survive.  So what may stand between two parts of
# one span is first replaced by this character, and the patterns then need
# character classes only.  Its own occurrences in a text become another one.
JOINT = ""

LOCAL = f"A-Za-z0-9._%+{JOINT}-"
EMAIL = f"(?:\\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++{JOINT}[A-Za-z0-9{JOINT}-]++"
IP = "(?<![0-9])[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++"
CARD = f"[0-9][0-9{JOINT}]*+"
PHONE = "\\+[0-9][\\x20().0-9-]+[0-9]"



def _any_of(words: frozenset[str]) -> str:
    """A pattern for any of the words, sorted by first letter so that few are tried."""
    by_letter = defaultdict(list)
    for word in sorted(words, key=lambda w: (-len(w), w)):
        by_letter[word[0]].append(word[1:])
    return "(?:" + "|".join(f"{letter}(?:{'|'.join(rest)})" for letter, rest in sorted(by_letter.items())) + ")"


# Candidates for the labelers, besides joined digit runs.
NATIONAL = r"(?<![0-9])(?<![0-9][.-])(?:\([0-9]{3,4}\)[ .-]?|0?[0-9]{3}[ .-])[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
_SURNAME = r"\x20\p{Lu}[\p{L}'-]++"
NAME = (rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{_any_of(FIRST_NAMES)}(?!\p{{L}})(?:\x20\p{{Lu}}\.)?(?:{_SURNAME})?"
        rf"|{_any_of(SURNAMES)}(?!\p{{L}}))")
PLACE = rf"(?<!\p{{L}})(?=\p{{Lu}}){_any_of(PLACES)}(?!\p{{L}})"

# What the labelers look for.
NATIONAL_FORMAT = r"^(\(?0?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})$"
PERSONAL_WORDS = r"(?i)(account|birth|call|card|contact|fax|iban|member|mobile|name|passport|phone|ssn|tax|tel)[^0-9]{0,20}$"
ORDINARY_WORDS = r"(?i)(build|error|id|isbn|issue|line|order|page|part|rev|serial|ticket|version)[^0-9]{0,12}$"
NAME_WORDS = r"(?i)\b(author|by|called|contact|dear|dr|from|hello|hi|i am|i'm|miss|mr|mrs|ms|name|name is|named|patient|prof|regards|sincerely|signed)[\s.,:]{0,3}$"
PLACE_WORDS = r"(?i)\b(address|born in|city|home|home in|live in|lives in|lived in|living in|moved to|resident of|street|town)\b[^.!?\n]{0,20}$"
THING_WORDS = r"(?i)\b(a|an|the|this|that)\s$"
LABELERS = ("format", "gazetteer", "context", "length")


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches in order as (kind, start, end, found), positions from 0."""
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,found:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("found")))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(none)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _base_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with the matches of each fixed pattern and all candidates for the labelers."""
    plain = F.translate(F.coalesce("text", F.lit("")), JOINT, "?")
    none = F.array().cast("array<struct<kind:string,start:int,end:int,found:string>>")
    numeric = F.regexp_replace("plain", "(?<=[0-9])[\\x20-](?=[0-9])", JOINT)
    dotted = F.regexp_replace("plain", "(?<=[A-Za-z0-9-])\\.(?=[A-Za-z0-9-])", JOINT)
    has_digit = F.col("plain").rlike("[0-9]")
    return (docs.select("doc_id", plain.alias("plain"))
            .withColumn("email", F.when(F.contains("plain", F.lit("@")), _spans(dotted, EMAIL, "email")).otherwise(none))
            .withColumn("ip", F.when(has_digit, F.filter(_spans(F.col("plain"), IP, "ip"), lambda s: F.forall(
                F.split(s["found"], "\\."), _is_ip_part))).otherwise(none))
            .withColumn("run", F.when(has_digit, _spans(numeric, CARD, "card")).otherwise(none))
            .withColumn("national", F.when(has_digit, _spans(F.col("plain"), NATIONAL, "number")).otherwise(none))
            .withColumn("names", _spans(F.col("plain"), NAME, "name"))
            .withColumn("places", _spans(F.col("plain"), PLACE, "place"))
            .withColumn("phone", F.when(F.contains("plain", F.lit("+")), F.filter(
                _spans(F.col("plain"), PHONE, "phone"), lambda s: F.length(_digits(s["found"])).between(9, 15))).otherwise(none)))


def _is_ip_part(part: Column) -> Column:
    value = F.ltrim(part, F.lit("0"))
    return (F.length(value) < 3) | ((F.length(value) == 3) & (value <= "255"))


def _is_card(span: Column) -> Column:
    digits = _digits(span["found"])
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _before(span: Column, text: Column) -> Column:
    return F.substring(text, F.greatest(span["start"] - 39, F.lit(1)), F.least(span["start"], F.lit(40)))


def _overlaps(span: Column, others: str) -> Column:
    return F.exists(others, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))


def _names_someone(before: Column) -> Column:
    names = sorted((FIRST_NAMES | SURNAMES) - ORDINARY)
    return F.exists(F.split(before, r"[^\p{L}]+"), lambda w: w.isin(*names))


def _number_votes(span: Column, text: Column) -> Column:
    """The labelers' votes on a number (1 yes, -1 no, 0 no opinion), then its shape."""
    found = F.translate(span["found"], JOINT, "-")
    digits = _digits(found)
    before = _before(span, text)
    size = F.length(digits)
    return F.array(
        _vote(found.rlike(NATIONAL_FORMAT), size < 9),
        _vote(_names_someone(before), size == 16),       # would be a card, but its check digit is wrong
        _vote(before.rlike(PERSONAL_WORDS), before.rlike(ORDINARY_WORDS)),
        _vote(size.isin(9, 10, 11, 15, 16), (size < 9) | (size > 19)),
        F.least(size, F.lit(20)), F.when(F.contains(found, F.lit("-")), 1).otherwise(0))


def _name_votes(span: Column, text: Column) -> Column:
    """The same for a name."""
    words, before = F.split(span["found"], " "), _before(span, text)
    several = F.size(words) > 1
    return F.array(
        _vote(several, ~several),
        _vote(several & F.element_at(words, -1).isin(*sorted(SURNAMES)), ~several & span["found"].isin(*sorted(ORDINARY))),
        _vote(before.rlike(NAME_WORDS), before.rlike(THING_WORDS)),
        F.lit(0), F.size(words), F.lit(0))


def _place_votes(span: Column, text: Column) -> Column:
    """The same for a place, which is personal where it is said to be someone's."""
    before = _before(span, text)
    return F.array(
        F.lit(0), _vote(_names_someone(before), span["found"].isin(*sorted(ORDINARY))),
        _vote(before.rlike(PLACE_WORDS), ~before.rlike(PLACE_WORDS)), F.lit(0), F.lit(0), F.lit(1))


def estimate_reliability(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a span with these votes is personal, from how often
    each combination of votes occurs.  Labelers start out trusted alike."""
    total = sum(counts.values())
    chance = {votes: 1 / (1 + math.exp(-1.5 * sum(votes))) for votes in counts}
    for _ in range(rounds):
        share = (sum(chance[v] * n for v, n in counts.items()) + 1) / (total + 2)
        seen = [defaultdict(lambda: [1.0, 1.0]) for _ in LABELERS]
        for votes, n in counts.items():
            for labeler, vote in enumerate(votes):
                seen[labeler][vote][0] += n * chance[votes]
                seen[labeler][vote][1] += n * (1 - chance[votes])
        yes, no = total * share + 3, total * (1 - share) + 3
        for votes in counts:
            odds = math.log(share / (1 - share)) + sum(
                math.log(seen[k][v][0] / yes) - math.log(seen[k][v][1] / no) for k, v in enumerate(votes) if v)
            chance[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def train_classifier(counts: dict[tuple[int, ...], int]) -> tuple[float, list[dict[int, float]]]:
    """Naive Bayes on votes and shape, with the estimated chances as labels:
    the prior log-odds and those of every value of every feature."""
    by_votes: dict[tuple[int, ...], int] = defaultdict(int)
    for features, n in counts.items():
        by_votes[features[:len(LABELERS)]] += n
    chance = estimate_reliability(by_votes)
    yes, no = 1.0, 1.0
    seen: list[dict[int, list[float]]] = [defaultdict(lambda: [0.5, 0.5]) for _ in next(iter(counts))]
    for features, n in counts.items():
        p = chance[features[:len(LABELERS)]]
        yes, no = yes + n * p, no + n * (1 - p)
        for k, value in enumerate(features):
            seen[k][value][0] += n * p
            seen[k][value][1] += n * (1 - p)
    return math.log(yes / no), [{v: math.log(a / yes) - math.log(b / no) for v, (a, b) in s.items()} for s in seen]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) to one row (doc_id, spans) each; spans is an
    array of (kind, start, end) in text order.  Null texts hold none.  Numbers
    are judged by what was learnt from all numbers; names and places likewise."""
    with WorkTables(docs.sparkSession, "personal-data") as tables:
        found = _base_spans(docs)
        card = F.filter("run", _is_card)
        base = F.concat("email", "ip", card, "phone")
        # Numbers of seven digits or more, names and places that no fixed pattern covers.
        # A national number goes before the digit runs inside it, but not before one that holds it.
        national = F.filter("national", lambda s: ~F.exists("run", lambda r: (r["start"] <= s["start"]) & (s["end"] <= r["end"])))
        runs = F.filter("run", lambda s: (F.length(_digits(s["found"])) >= 7) & ~_overlaps(s, "national"))

        def judge(spans: Column, kind: str, votes: Callable[[Column, Column], Column]) -> Column:
            return F.transform(F.filter(spans, lambda s: ~_overlaps(s, "base")), lambda s: F.struct(
                F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                votes(s, F.col("plain")).alias("votes")))

        places = F.filter("places", lambda s: ~_overlaps(s, "names"))
        found = tables.write(found.withColumn("base", base).withColumn("national", national).withColumn("run", runs).select(
            "doc_id", F.transform("base", lambda s: s.dropFields("found")).alias("base"),
            F.concat(judge(F.concat("national", "run"), "number", _number_votes), judge(F.col("names"), "name", _name_votes),
                     judge(places, "place", _place_votes)).alias("free")))
        counts = defaultdict(dict)      # of numbers, and of names and places together
        for r in found.select(F.explode("free").alias("s")).groupBy((F.col("s.kind") == "number").alias("number"), "s.votes").count().collect():
            counts[r["number"]][tuple(r["votes"])] = r["count"]
        models = {number: train_classifier(seen) for number, seen in counts.items()}

        def is_personal(span: Column) -> Column:
            answer = F.lit(False)
            for number, (prior, odds) in models.items():
                tables_of = [F.create_map(*(F.lit(x) for pair in values.items() for x in pair)) for values in odds]
                score = sum((F.element_at(t, span["votes"][k]) for k, t in enumerate(tables_of)), F.lit(prior))
                answer = F.when((span["kind"] == "number") == F.lit(number), score > 0).otherwise(answer)
            return answer

        more = F.transform(F.filter("free", is_personal), lambda s: s.dropFields("votes"))
        found = found.select("doc_id", F.concat("base", more).alias("spans"))
        order = F.transform("spans", lambda s: F.struct(
            s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s.alias("span")))
        return materialize(found.select("doc_id", F.array_sort(order)["span"].alias("spans")), "personal-data")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts by pattern, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def text(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return found.select("doc_id", *[count(k) for k in KINDS if k not in JUDGED], F.sha2(text(F.filter("spans", lambda s: ~s["kind"].isin(*JUDGED))), 256)
                        .alias("base_sha256"), text(F.col("spans")).alias("spans"), *map(count, JUDGED))
