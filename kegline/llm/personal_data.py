"""Personal data and secrets in documents.

Mail addresses, IP addresses, card numbers and phone numbers have formats that
can be checked, so patterns find them. Secrets, names of people and postal addresses
have none. Candidates for these come in four groups: long strings of letters and digits,
values that a word like "password" announces, capitalised words after a common given name
or a title, and street names with a number. Six weak labelers vote on each candidate: its
characters, a gazetteer, and the context. No labeler is reliable and nothing is labelled
by hand.

For each group, expectation-maximisation estimates from all candidates how often each
labeler is right, and from that how likely each candidate is personal. A logistic
classifier over votes and shape is then trained on these probabilities. It
decides about the candidates. Both steps work on counts of vote patterns, so
all candidates of the corpus take part and at most ``4 * 2 ** FEATURES`` counts reach
Spark's driver.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.llm import corpus
from kegline.llm.gazetteer import (
    ENGLISH_STREETS, FRENCH_STREETS, GERMAN_STREETS, GIVEN_NAMES, NOT_SURNAMES, SHORTENED_STREETS, SPANISH_STREETS,
)
from kegline.runtime import cut_lineage

# Executors receive this module with each task and need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# In this order spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone", "secret", "name", "address"]
BY_PATTERN = 4  # so many of them have a format that can be checked
# Groups of candidates, and the kind that each stands for. Of overlapping candidates the earlier group's stays.
LONG_STRING, ANNOUNCED_VALUE, STREET_ADDRESS, PERSON = range(4)
KIND_OF_GROUP = [KINDS.index(k) for k in ("secret", "secret", "address", "name")]

MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# These take a whole run of digits even where the rest is missing, so that no
# run is tried again from its second digit.
ADDRESS = re.compile(r"[0-9]++(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

CANDIDATE = re.compile(r"[A-Za-z0-9_/+=-]{16,}+")
# Words that announce a secret.
ANNOUNCING = re.compile(r"token|secret|passw|passphrase|pwd|api.?key|access.?key|private.?key|credential|auth", re.IGNORECASE)
ASSIGNED = re.compile(r"[=:]\s*[\"']?\Z")
HEX = re.compile(r"[0-9a-fA-F]+\Z")
CONTEXT = 24

# A value in quotes or up to the next blank, and what must stand before its ``=`` or ``:``.
VALUE = re.compile(r"""[=:][ \t]{0,3}(?:"([^"\n]{3,80})"|'([^'\n]{3,80})'|([^\s"',;]{3,}+))""")
ANNOUNCED = re.compile(
    r"(?:token|secret|passw(?:or)?[dt]|passphrase|pwd|(?:api|access|private)[_ -]?key|credential|mot de passe|contraseña)[\"']?[ \t]{0,3}\Z", re.IGNORECASE)
ARTICLE = re.compile(r"\b(?:the|an?|one|der|die|das|ein|le|la|un|une|el|una)\s+(?:\w+\s+)?\Z", re.IGNORECASE)
PLACEHOLDER = re.compile(r"[<{$*\[(%].*|(?:none|null|nil|true|false|required|optional|string|invalid|missing|example|your.*|x+|\.+)\Z", re.IGNORECASE)
VALUE_ENDS = re.compile(r"[\"']?[ \t]*(?:[,;)}\]\r\n]|\Z)")
CHARACTER_CLASSES = [re.compile(c) for c in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")]

CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+(?:['’-][A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+)*+"
NAME_PARTS = r"(?:(?:[A-Z]\.|van|von|de|del|della|di|da|der|den|la) )*+"
CAPITALISED_RUN = re.compile(rf"\b{CAPITALISED}(?: {NAME_PARTS}{CAPITALISED})++")
TITLE = re.compile(r"(?:\b(?:mrs?|ms|dr|prof|herr|frau|mme|sra?|dear|name|contact|patient|customer)\b\.?|\bname is|\bich heiße|je m'appelle|me llamo)[ :]{1,3}\Z", re.IGNORECASE)
PERSON_ACTS = re.compile(r"'s\b|,? (?:is|was|has|had|said|says|wrote|told|lives?|lived|works?|born|aged|who|ist|war|hat|sagte|wohnt|est|était|habite|es|era|vive|dijo)\b| ?[(<]")

NUMBER = re.compile(r"[0-9]++")
# Streets named after their number, and before it. Each has the word for "street" as its group.
AFTER_NUMBER = re.compile(
    rf"[A-Za-z]? (?:{CAPITALISED} ){{1,3}}({'|'.join(ENGLISH_STREETS)})\b"
    rf"|,? ({'|'.join(FRENCH_STREETS)}) (?:(?:de|du|des|la|le|les) |[dl]['’])*+{CAPITALISED}(?:[ -]{CAPITALISED})*+")
BEFORE_NUMBER = re.compile(
    rf"\b(?:[A-ZÄÖÜ][a-zäöüß-]*({'|'.join(map(re.escape, GERMAN_STREETS))})"
    rf"|({'|'.join(map(re.escape, SPANISH_STREETS))}) (?:(?:de|del|la|las|los) )*+{CAPITALISED}(?: {CAPITALISED})*+,?) \Z")
STREET_LENGTH = 60
POSTCODE = re.compile(r"\b(?:[0-9]{4,5}|[A-Z]{1,2}[0-9][A-Z0-9]? ?[0-9][A-Z]{2})\b")
AT_HOME = re.compile(r"\b(?:address|adresse|dirección|lives?|lived|living|located|visit|deliver|ship|send|at|wohn\w*|habite|vive)\b[^.\n]{0,12}\Z", re.IGNORECASE)
ADDRESS_ENDS = re.compile(r"\s*(?:[,.;)\n]|\Z)")
MORE_CAPITALS = re.compile(r" [A-ZÀ-ÖØ-Þ]")

# The first six are the labelers' votes, the others describe the shape.
LABELERS, FEATURES = 6, 8
EXPECTED_RIGHT = 0.75
PENALTY = 0.001


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def mail_spans(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches: each takes all name characters before its ``@`` that are still free."""
    free = 0
    for m in MAIL_DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in NAME_CHARACTERS:
            start -= 1
        if start < m.start():
            yield start, m.end()
            free = m.end()


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of all data with a checkable format."""
    found = []
    if "@" in text:
        found += [(a, 0, b) for a, b in mail_spans(text)]
    if DIGIT.search(text):
        for m in ADDRESS.finditer(text):
            if m[1] is not None and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def as_bits(marks: list[bool]) -> int:
    return sum(1 << i for i, mark in enumerate(marks) if mark)


def long_strings(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, end, features as bits) of strings that may be access tokens."""
    for m in CANDIDATE.finditer(text):
        value = m[0].strip("-_=/+")
        digits = sum("0" <= c <= "9" for c in value)
        if not digits or digits == len(value) or len(value) < 16:
            continue
        start = m.start() + m[0].index(value)
        before = text[max(0, start - CONTEXT):start]
        after = text[start + len(value):start + len(value) + 1]
        marks = [
            HEX.match(value) is not None,
            ANNOUNCING.search(before) is not None,
            ASSIGNED.search(before) is not None,
            before[-1:] in ("'", '"') and before[-1:] == after,
            0.15 <= digits / len(value) <= 0.85,
            len(set(value.lower())) >= 10,
            len(value) >= 32,
            value.lower() != value != value.upper(),
        ]
        yield start, start + len(value), as_bits(marks)


def announced_values(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, end, features) of values after a word like "password" and ``=`` or ``:``."""
    for m in VALUE.finditer(text):
        word = ANNOUNCED.search(text, max(0, m.start() - CONTEXT), m.start())
        if not word:
            continue
        value = m[m.lastindex]
        if m.lastindex == 3:
            value = value.rstrip(".)]}")
        start, end = m.start(m.lastindex), m.start(m.lastindex) + len(value)
        classes = sum(c.search(value) is not None for c in CHARACTER_CLASSES)
        if value and not PLACEHOLDER.match(value):
            yield start, end, as_bits([
                classes >= 2,
                m.lastindex < 3,
                VALUE_ENDS.match(text, end) is not None,
                not value.isalpha(),
                ARTICLE.search(text[max(0, word.start() - CONTEXT):word.start()]) is None,
                len(value) >= 6,
                classes >= 3,
                len(value) >= 12,
            ])


def street_addresses(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, end, features) of street names with a number."""
    for number in NUMBER.finditer(text):
        start, end = number.span()
        if end - start > 5:
            continue
        m = AFTER_NUMBER.match(text, end)
        if m:
            end = m.end()
        elif text[start - 1:start] == " ":
            before = max(0, start - STREET_LENGTH)
            m = BEFORE_NUMBER.search(text[before:start])
            start = before + m.start() if m else start
        if m:
            yield start, end, as_bits([
                m[m.lastindex] not in SHORTENED_STREETS,
                len(number[0]) <= 4 and number[0][0] != "0",
                POSTCODE.search(text, end, end + 40) is not None,
                ADDRESS_ENDS.match(text, end) is not None,
                AT_HOME.search(text[max(0, start - CONTEXT):start]) is not None,
                MORE_CAPITALS.match(text, end) is None,
                len(number[0]) <= 3,
                "\n" in text[end:end + 2],
            ])


def people(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, end, features) of capitalised words from a common given name, or after a title."""
    for m in CAPITALISED_RUN.finditer(text):
        words = [(w.start() + m.start(), w.end() + m.start(), w[0]) for w in re.finditer(r"\S+", m[0])]
        titled = TITLE.search(text[max(0, m.start() - CONTEXT):m.start()]) is not None
        i = 0
        while i < len(words) - 1:
            known = words[i][2].split("-")[0] in GIVEN_NAMES
            after_title = (titled and i == 0) or (i > 0 and TITLE.search(words[i - 1][2] + " ") is not None)
            if not known and not after_title:
                i += 1
                continue
            last = i + 1  # further given names, initials and particles, then the surname
            while last < len(words) - 1 and (words[last][2] in GIVEN_NAMES or words[last][2][-1] == "." or words[last][2][0].islower()):
                last += 1
            start, end, surname = words[i][0], words[last][1], words[last][2]
            i, first = last + 1, i
            if surname in NOT_SURNAMES:
                continue
            yield start, end, as_bits([
                known,
                after_title,
                last == len(words) - 1,
                len(surname) >= 3,
                len(words) <= 4,
                PERSON_ACTS.match(text, end) is not None,
                last > first + 1,
                len(surname) >= 5,
            ])


def candidate_spans(text: str, own: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, end, group and features) of what may be personal, outside the spans ``own`` and each other."""
    starts, ends = [], []  # what is taken, as disjoint stretches in order
    for a, _, b in own:
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    found = []
    for group, search in enumerate((long_strings, announced_values, street_addresses, people)):
        for a, b, features in search(text):
            i = bisect_right(ends, a)
            if i == len(ends) or starts[i] >= b:
                starts.insert(i, a)
                ends.insert(i, b)
                found.append((a, b, group << FEATURES | features))
    return found


def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans and candidates of (doc_id, text) rows."""
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    candidate = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("features", pa.int32())])
    for batch in batches:
        spans, candidates = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            own = pattern_spans(text)
            spans.append([{"start": a, "kind": k, "end": b} for a, k, b in own])
            candidates.append([{"start": a, "end": b, "features": f} for a, b, f in candidate_spans(text, own)])
        yield pa.record_batch(
            [batch.column(0), pa.array(spans, pa.list_(span)), pa.array(candidates, pa.list_(candidate))],
            names=["doc_id", "spans", "candidates"])


# ---------------------------------------------------------------- weak supervision


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    Starts from the share of votes. ``votes`` is a 0/1 matrix with a row per
    pattern, ``counts`` says how often each occurs. Labelers are expected to be right
    ``EXPECTED_RIGHT`` of the time, which weighs as much as all candidates do. So where
    all candidates are alike, they are not split in two.
    """
    p = np.clip(votes.mean(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        weights = np.stack([counts * (1 - p), counts * p])
        # A labeler is taken to vote for personal data at least as often as for anything else.
        expected = np.array([[1 - EXPECTED_RIGHT], [EXPECTED_RIGHT]]) * counts.sum()
        rates = (weights @ votes + expected) / (weights.sum(axis=1, keepdims=True) + counts.sum())
        rates[1] = np.maximum(rates[1], rates[0])
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        logs = np.log(prior)[:, None] + np.log(rates) @ votes.T + np.log(1 - rates) @ (1 - votes).T
        p = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return p


def train_classifier(features: np.ndarray, counts: np.ndarray, target: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probabilities by a logistic classifier fitted to probable labels (Newton's method, ridge penalty)."""
    x = np.hstack([features, np.ones((len(features), 1))])
    counts = counts / counts.sum()  # so that the penalty weighs the same in every corpus
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (target - p)) - PENALTY * weights
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + PENALTY * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def accepted_patterns(patterns: dict[int, int]) -> list[int]:
    """Patterns (group and features) that mark personal data, given how often each occurs in the corpus."""
    accepted = []
    for group in range(len(KIND_OF_GROUP)):
        names = sorted(name for name in patterns if name >> FEATURES == group)
        if names:
            features = np.array([[name >> i & 1 for i in range(FEATURES)] for name in names], dtype=float)
            counts = np.array([patterns[name] for name in names], dtype=float)
            likely = estimate(features[:, :LABELERS], counts)
            final = train_classifier(features, counts, likely)
            accepted += [name for name, p in zip(names, final) if p > 0.5]
    return accepted


# ---------------------------------------------------------------- per document


def personal_spans(docs: DataFrame) -> DataFrame:
    """doc_id and spans (start, kind, end) of every document, in order of start and kind.

    Places are code points from 0, ends exclusive; ``kind`` indexes ``KINDS``.
    Null text counts as empty. Repeated rows give repeated results, an empty table none.
    """
    longs = "ARRAY<STRUCT<start: BIGINT, kind: INT, end: BIGINT>>"
    schema = f"doc_id BIGINT, spans {longs}, candidates ARRAY<STRUCT<start: BIGINT, end: BIGINT, features: INT>>"
    found = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find_spans, schema))
    counted = found.select(F.explode("candidates.features").alias("f")).groupBy("f").count().collect()  # at most 4 * 2 ** FEATURES rows
    accepted = accepted_patterns({r["f"]: r["count"] for r in counted})
    kind = lambda features: F.get(F.array(*[F.lit(k) for k in KIND_OF_GROUP]), F.shiftright(features, FEATURES))
    judged = F.transform(
        F.filter("candidates", lambda c: c["features"].isin(accepted)) if accepted else F.slice("candidates", 1, 0),
        lambda c: F.struct(c["start"].alias("start"), kind(c["features"]).alias("kind"), c["end"].alias("end")))
    return found.select("doc_id", F.sort_array(F.concat("spans", judged.cast(longs))).alias("spans"))


def described(spans: Column) -> Column:
    """kind:start:end of each span, separated by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by kind and all spans of personal data in every document.

    ``base_sha256`` is the digest of the spans that patterns found.
    """
    found = personal_spans(corpus.documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    by_pattern = F.filter("spans", lambda s: s["kind"] < BY_PATTERN)
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:BY_PATTERN]],
        F.sha2(described(by_pattern), 256).alias("base_sha256"), described(F.col("spans")).alias("spans"))
