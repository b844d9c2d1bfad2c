"""Personal data in texts: certain formats by rule, looser ones by boosted trees.

Rules find e-mail addresses, IP addresses, payment cards and phone numbers in
their usual form. Looser generators propose overlapping candidates: addresses
spelled out with "at" and "dot", phone numbers without a country code, cards
with other separators. Boosted trees learn which of them are real. True examples
are the rules' own matches, rewritten into the looser forms in their place. False
ones are what the rules reject, and sentence ends, years, dates and scores put
where a sentence ends. A threshold calibrated for precision decides which
candidates become spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.common import per_text, stored

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
LOOSE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]{2,64}(?: ?[\[(] ?at ?[\])] ?| at )[A-Za-z0-9-]{2,64}"
                        r"(?:(?: ?[\[(] ?dot ?[\])] ?| dot |\.)[A-Za-z0-9-]{2,64})+", re.IGNORECASE),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[./_][0-9]{3,6}){2,4}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ .-][0-9]{2,4}){2,4}(?![0-9])"),
}
SENTENCE_END = re.compile(r"([^\W\d_]{2,64}) ([^\W\d_]{2,64})\. ?(?=([^\W\d_]{2,64}))")
SPELLINGS = ((" [at] ", " [dot] "), (" at ", " dot "), ("(at)", "."), (" (at) ", " (dot) "))
WORD_BEFORE = re.compile(r"([^\W\d_]+)\W*\Z")
# Words that name the kind of data which follows them.
CUES = {"email": {"email", "mail", "contact", "write"}, "ip": {"ip", "host", "server", "address"},
        "card": {"card", "visa", "mastercard", "credit", "payment"},
        "phone": {"phone", "tel", "telephone", "call", "mobile", "fax"}}
CONTEXT = 24
PRECISION = 0.99
SPAN = "struct<kind:string,start:int,end:int>"


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts double."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, an at sign and a dotted domain, in linear time."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and (text[start - 1] in "._%+-" or (text[start - 1].isascii() and text[start - 1].isalnum())):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        last = domain.end() if domain else at + 1
        at = text.find("@", last)


def by_rule(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """(kind, start, end, valid) of every match of the rules' formats."""
    if "@" in text:
        yield from (("email", start, end, True) for start, end in emails(text))
    if DIGIT.search(text):
        for match in IP.finditer(text):
            yield "ip", *match.span(), all(
                len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split("."))
        for match in CARD.finditer(text):
            digits = digits_of(match[0])
            if len(digits) > 5:
                yield "card", *match.span(), 12 <= len(digits) <= 19 and luhn(digits)
        for match in PHONE.finditer(text):
            yield "phone", *match.span(), 9 <= len(digits_of(match[0])) <= 15


def format_and_context(text: str, kind: str, start: int, end: int) -> list[float]:
    found, before, after = text[start:end], text[max(0, start - CONTEXT):start], text[end:end + 1]
    # Length and digits of an address say nothing about it.
    figures = "" if kind == "email" else found
    digits, word, numbers = digits_of(figures), WORD_BEFORE.search(before), re.findall("[0-9]+", figures)
    years = [n for n in numbers if len(n) == 4 and "1900" <= n < "2100"]
    return [*(float(kind == k) for k in KINDS), float(len(digits)), float(len(figures) - len(digits)),
            float(len({c for c in found if not c.isalnum()})), float(bool(digits) and luhn(digits)),
            float(max(map(len, numbers), default=0)), float(len(numbers)), float(len(years)),
            float(all(len(n) < 3 for n in numbers)), float(any(c in found for c in "[(")),
            float(" dot " in found.lower()), float(bool(re.search(r"\.[^\W\d_a-z]", found))),
            float(bool(word) and word[1].lower() in CUES[kind]),
            float(before[-1:] in ("=", "#", "\"", "'", "/", "_")), float(after in ("%", "\"", "'", "/", "_", "="))]


def loosened(kind: str, found: str, style: int) -> str:
    """Data that a rule found, written as people write it to be read by people only."""
    if kind == "email":
        name, domain = found.rsplit("@", 1)
        at, dot = SPELLINGS[style % len(SPELLINGS)]
        return name + at + domain.replace(".", dot)
    if kind == "card":
        digits = digits_of(found)
        return "._/"[style % 3].join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return re.sub(r"^\+[0-9]{1,3}[ ().-]*", "", found) if kind == "phone" else ""


def ordinary(size: int, words: tuple[str, str, str]) -> Iterator[tuple[str, str]]:
    """(kind, text) of what looks like loosely written data but is none; ``size`` varies it."""
    year, day = 1950 + size % 75, 1 + size % 28
    yield "email", f"{words[0]} at {words[1]}.{words[2].capitalize()}"
    yield "phone", (f"{year} {year + 1} {year + 2} {year + 3}", f"{day:02}.{1 + size % 12:02}.{year}",
                    f"{year}-{1 + size % 12:02}-{day:02}", f"{day}-{10 + size % 15} {10 + day}-{10 + size % 13}",
                    f"{year} {year + 1} {year + 2}")[size % 5]
    yield "card", "._/"[size % 3].join(str(year + i) for i in range(3 + size % 2))


def spans_and_candidates(text: bytes) -> tuple[list[dict], list[dict]]:
    """The rules' spans, and candidates with their features.

    The label is 1 or 0 for examples, true and false ones, and null where a
    loose generator proposes a candidate.
    """
    text = text.decode()
    spans, candidates = [], []

    def propose(kind, start, end, label, written=text):
        candidates.append({"span": {"kind": kind, "start": start, "end": end}, "label": label,
                           "features": format_and_context(written, kind, start, end)})

    def example(kind, start, end, label, words):
        if kind in LOOSE and LOOSE[kind].fullmatch(words):
            before = text[max(0, start - CONTEXT):start]
            propose(kind, len(before), len(before) + len(words), label, before + words + text[end:end + 1])

    for kind, start, end, valid in by_rule(text):
        if valid:
            spans.append({"kind": kind, "start": start, "end": end})
            example(kind, start, end, 1, loosened(kind, text[start:end], start))
        else:
            propose(kind, start, end, 0)
    end = SENTENCE_END.search(text)
    if end:
        for kind, words in ordinary(len(text), end.groups()):
            example(kind, *end.span(), 0, words)
    taken = sorted((s["start"], s["end"]) for s in spans)
    starts, ends = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
    for kind, pattern in LOOSE.items():
        if kind == "email" or DIGIT.search(text):
            for match in pattern.finditer(text):
                before = bisect_left(starts, match.end())
                if not before or ends[before - 1] <= match.start():
                    propose(kind, *match.span(), None)
    return spans, candidates


def calibrated_threshold(scored: list[tuple[float, int, int]]) -> float:
    """The lowest score from which on the share of true candidates is at least PRECISION.

    Each distinct score comes with its numbers of true and of all candidates.
    Above 1, so that nothing passes, if there is no such score.
    """
    best, true, count = 2.0, 0, 0
    for score, more_true, more in sorted(scored, reverse=True):
        true, count = true + more_true, count + more
        if true >= PRECISION * count:
            best = score
    return best


def chosen_candidates(candidates: DataFrame) -> DataFrame:
    """The loose candidates that the trees accept. Without both kinds of examples there are none.

    Every labelled candidate counts: equal ones are one example with their
    number as its weight. Those of every second text are for calibration.
    """
    known = candidates.where("label IS NOT NULL").groupBy(
        "features", "label", (F.xxhash64("row") % 2 == 0).alias("fits")).agg(F.count(F.lit(1)).alias("n"))
    known = stored(known.select(F.col("label").cast("double"), array_to_vector("features").alias("features"), "n", "fits"),
                   "known-candidates")
    loose = candidates.where("label IS NULL")
    totals = dict(map(tuple, known.where("fits").groupBy("label").agg(F.sum("n")).collect()))
    if len(totals) < 2 or loose.isEmpty():
        return loose.select("row", "span").limit(0)
    # Both labels weigh the same in all, or the trees would never look into the rarer one.
    weight = F.col("n") * F.when(F.col("label") == 1, totals[0.0] / totals[1.0]).otherwise(1.0)
    model = GBTClassifier(maxIter=16, maxDepth=4, seed=7, weightCol="weight").fit(
        known.where("fits").withColumn("weight", weight))
    score = vector_to_array("probability")[1]
    held = model.transform(known.where("NOT fits")).groupBy(score.alias("score")).agg(
        F.sum(F.col("n") * F.col("label").cast("int")), F.sum("n")).collect()
    threshold = calibrated_threshold([tuple(row) for row in held])
    return model.transform(loose.withColumn("features", array_to_vector("features"))).where(
        score >= threshold).select("row", "span")


def personal_data(docs: DataFrame, keep: str = "doc_id") -> DataFrame:
    """The ``keep`` column of every row, its ``rule_spans`` and all its ``spans``.

    Spans are arrays of (kind, start, end) in code points, end exclusive, sorted
    by start and then by kind in the order of KINDS. Rules' spans always stay.
    Null and empty texts have none, and every input row gives one row.
    """
    fields = f"rule_spans array<{SPAN}>, candidates array<struct<span:{SPAN},label:int,features:array<double>>>"
    # Rows are told apart by a number of their own, since ids may be missing or repeated.
    found = stored(per_text(docs, [keep], lambda: spans_and_candidates, fields).withColumn(
        "row", F.monotonically_increasing_id()), "spans")
    candidates = found.select("row", F.explode("candidates").alias("candidate")).select("row", "candidate.*")
    added = chosen_candidates(candidates).groupBy("row").agg(F.collect_set("span").alias("added"))
    order = F.create_map(*(F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)))

    def in_order(spans):
        keyed = F.transform(spans, lambda s: F.struct(s["start"], order[s["kind"]], s["end"], s["kind"]))
        keyed = F.array_sort(keyed)
        return F.transform(keyed, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    every = F.concat("rule_spans", F.coalesce("added", F.array().cast(f"array<{SPAN}>")))
    return found.join(added, "row", "left").select(
        keep, in_order(F.col("rule_spans")).alias("rule_spans"), in_order(every).alias("spans"))


def redacted(text: str, spans: str) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans are merged."""
    def cut(done, span):
        part = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        longer = F.struct(span["end"].alias("at"), F.concat(
            done["text"], part, F.lit("["), F.upper(span["kind"]), F.lit("]")).alias("text"))
        return F.when(span["end"] > done["at"], longer).otherwise(done)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.when(F.size(spans) == 0, F.col(text)).otherwise(F.aggregate(
        spans, start, cut, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))))
