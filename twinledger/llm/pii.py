"""Personal data in texts, found by labelers that vote and a span classifier trained on their votes.

Patterns propose spans. Three labelers judge each one: a regex labeler by its exact form,
a gazetteer labeler by lists of known codes and names, a context labeler by the words in
front of it. Nobody labels by hand: expectation-maximisation over the counts of all vote
combinations in the corpus estimates how reliable each labeler is and how likely each
combination is to mean personal data. A classifier learns that from features of the spans.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.llm.columns import text_or_empty

#: Kinds with an exact rule, whose spans always stay; then kinds that the classifier decides on.
BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("local_phone", "iban", "tax_id")
KINDS = BASE_KINDS + LEARNED_KINDS

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: An address that fails from the first digit of a run fails from the later ones too.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LEARNED_PATTERNS = {
    "local_phone": re.compile(r"(?<![\w+])(?:\([0-9]{3}\)\x20?|[0-9]{3}[-.\x20])[0-9]{3}[-.\x20][0-9]{4}(?!\w)"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"),
    "tax_id": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
}

#: Words that announce personal data of a kind.
CONTEXT = {
    "email": ("mail", "contact", "write to", "schreib", "correo", "courriel"),
    "ip": ("ip", "host", "server", "client", "login"),
    "card": ("card", "visa", "mastercard", "karte", "tarjeta", "carte"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "llame", "appel"),
    "local_phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "konto", "cuenta", "compte", "bank"),
    "tax_id": ("ssn", "social security", "tax id", "taxpayer"),
}
#: Top-level domains of most personal addresses.
DOMAINS = ("com", "net", "org", "edu", "gov", "io", "de", "fr", "es", "uk", "br", "it", "nl")
#: First digits of the large card issuers' numbers.
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65")
#: Country codes in front of most phone numbers.
CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "39", "44", "49", "52", "55", "61", "81", "86", "91", "351")
#: Countries that issue IBANs, with the IBAN's length.
IBAN_LENGTHS = {"AT": 20, "BE": 16, "BR": 29, "CH": 21, "DE": 22, "ES": 24, "FR": 27, "GB": 22, "IT": 27, "NL": 18, "PL": 28, "PT": 25}


def number_of(part: str) -> int:
    """The value of a run of digits if it has three at most after its zeros, else 1000."""
    short = part.lstrip("0")
    return int(short or "0") if len(short) <= 3 else 1_000


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, ``@`` and a dotted domain, found from each ``@`` backwards in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank of the kind, end) of every match of the exact rules, offsets in code points."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if re.search("[0-9]", text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(number_of(p) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = digits_of(m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def _covered(spans: list[tuple[int, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover, in order and apart from each other."""
    starts: list[int] = []
    ends: list[int] = []
    for start, _, end in sorted(spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def other_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Further candidates that overlap no span found so far."""
    found: list[tuple[int, int, int]] = []
    if re.search("[0-9]", text):
        for rank, kind in enumerate(LEARNED_KINDS, len(BASE_KINDS)):
            starts, ends = _covered(taken + found)
            for m in LEARNED_PATTERNS[kind].finditer(text):
                behind = bisect_right(ends, m.start())  # the first stretch that ends later
                if behind == len(starts) or m.end() <= starts[behind]:
                    found.append((m.start(), rank, m.end()))
    return found


def _iban_valid(value: str) -> bool:
    turned = value[4:] + value[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def votes(text: str, start: int, kind: str, end: int) -> tuple[int, int, int]:
    """The regex, gazetteer and context labelers' votes: 1 for personal, -1 against, 0 for no opinion."""
    value = text[start:end]
    digits = digits_of(value)
    varied = len(set(digits)) > 2
    if kind == "email":
        form, known = 1 if value[0].isalnum() and ".." not in value else -1, value.rsplit(".", 1)[1].lower() in DOMAINS
    elif kind == "ip":
        parts = value.split(".")
        form, known = 1 if all(p == str(number_of(p)) for p in parts) else -1, parts[0] not in ("0", "10", "127", "255")
    elif kind == "card":
        form, known = 1 if varied else -1, digits.startswith(ISSUERS)
    elif kind == "iban":
        plain = value.replace(" ", "")
        form, known = 1 if _iban_valid(plain) else -1, IBAN_LENGTHS.get(plain[:2]) == len(plain)
    elif kind == "tax_id":
        form, known = 1 if digits[:3] not in ("000", "666") and digits[0] != "9" and digits[5:] != "0000" else -1, varied
    else:
        form, known = 1 if varied else -1, digits.startswith(CALLING_CODES) if kind == "phone" else digits[0] not in "01"
    before = text[max(0, start - 40) : start].lower()
    return form, 1 if known else -1, 1 if any(word in before for word in CONTEXT[kind]) else 0


def span_features(text: str, start: int, kind: str, end: int) -> int:
    """A small code of the span's kind, length and surroundings, which the classifier learns on."""
    quoted = start > 0 and text[start - 1] in "\"'<([:"
    ends = end == len(text) or text[end] in " \n.,;)>\"'"
    return ((KINDS.index(kind) * 4 + min((end - start) // 8, 3)) * 2 + quoted) * 2 + ends


SPAN_TYPE = "array<struct<start:int,rank:int,end:int,form:int,known:int,context:int,features:int>>"


def pii_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, spans) per row: all candidates with their votes and features, in order."""

    @F.pandas_udf(SPAN_TYPE)
    def scan(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            base = base_spans(text)
            out.append(
                [
                    (start, rank, end, *votes(text, start, KINDS[rank], end), span_features(text, start, KINDS[rank], end))
                    for start, rank, end in sorted(base + other_spans(text, base))
                ]
            )
        return pd.Series(out)

    text = text_or_empty(F.col(text_col))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), scan(text).alias("spans"))


def estimate_reliability(seen: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Probability that each vote combination means personal data, by expectation-maximisation.

    ``seen`` has one row of votes (-1, 0, 1) per combination and ``counts`` its frequency. For
    either truth each labeler has its own distribution of votes; a majority vote starts it off.
    """
    truth = np.clip(0.5 + 0.2 * seen.sum(axis=1), 0.1, 0.9)
    for _ in range(steps):
        log_odds = np.log((truth @ counts + 1) / ((1 - truth) @ counts + 1)) * np.ones(len(seen))
        for votes_of_one in seen.T:
            chance = []
            for weight in (truth * counts, (1 - truth) * counts):
                chance.append(np.array([weight[votes_of_one == v].sum() + 1 for v in (-1, 0, 1)]) / (weight.sum() + 3))
            log_odds += np.log(chance[0] / chance[1])[votes_of_one + 1]
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return truth


def _one_hot(features: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Kind, length, surroundings and votes as indicator columns, with a constant."""
    kind, length, quoted, ends = features // 16, features // 4 % 4, features // 2 % 2, features % 2
    blocks = [kind[:, None] == np.arange(len(KINDS)), length[:, None] == np.arange(4), quoted[:, None] == 1, ends[:, None] == 1]
    blocks += [column[:, None] == np.array([-1, 1]) for column in seen.T]
    return np.concatenate([*blocks, np.ones((len(features), 1), bool)], axis=1).astype(float)


def train_span_classifier(candidates: DataFrame, steps: int = 300) -> list[tuple[int, int, int, int, float]]:
    """(features, form, known, context, probability) for every combination in the corpus.

    The counts cover all candidates; as votes and features take few values, the driver gets
    a few thousand rows at most, whatever the corpus holds.
    """
    keys = ["features", "form", "known", "context"]
    rows = candidates.select(F.explode("spans").alias("s")).select("s.*").groupBy(*keys).agg(F.count("*").alias("n")).collect()
    if not rows:
        return []
    table = np.array([tuple(row) for row in rows], np.int64)
    features, seen, counts = table[:, 0], table[:, 1:4], table[:, 4].astype(float)
    truth = estimate_reliability(seen, counts)
    x, weight = _one_hot(features, seen), counts / counts.sum()
    fit = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curve = x.T @ (x * (weight * p * (1 - p))[:, None]) + 1e-3 * np.eye(len(fit))
        step = np.linalg.solve(curve, x.T @ (weight * (p - truth)) + 1e-3 * fit)
        fit -= step
        if np.abs(step).max() < 1e-8:
            break
    p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
    return [(*map(int, row[:4]), float(chance)) for row, chance in zip(table, p, strict=True)]


def find_pii(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """(id, text_hash, spans) per row; each span is (start, rank, end, kind).

    Spans of the exact rules always stay, others if the classifier gives them at least
    ``threshold``. A NULL text is empty. Repeated rows return as often as they come.
    """
    found = pii_candidates(docs, id_col, text_col).checkpoint()
    # Only the kinds that the classifier decides on need its verdicts.
    verdicts = train_span_classifier(found)
    accepted = [":".join(map(str, row[:4])) for row in verdicts if row[0] // 16 >= len(BASE_KINDS) and row[4] >= threshold]
    allowed = F.array(*[F.lit(code) for code in accepted]).cast("array<string>")

    def stays(span: Column) -> Column:
        code = F.concat_ws(":", span["features"], span["form"], span["known"], span["context"])
        return (span["rank"] < len(BASE_KINDS)) | F.array_contains(allowed, code)

    names = F.array(*[F.lit(kind) for kind in KINDS])
    kept = F.transform(
        F.filter("spans", stays), lambda s: F.struct(s["start"], s["rank"], s["end"], F.get(names, s["rank"]).alias("kind"))
    )
    return found.select("id", "text_hash", kept.alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def pii_report(docs: DataFrame) -> DataFrame:
    """Per document the number of matches of each exact rule, and all spans."""
    spans = F.col("spans")
    return find_pii(docs).select(
        F.col("id").alias("doc_id"),
        *[_count(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_joined(F.filter(spans, lambda s: s["rank"] < len(BASE_KINDS))), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
    )
