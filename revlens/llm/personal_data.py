"""Personal data in texts, by rules and by a model that learns from their votes.

Plain rules find e-mail addresses, IP addresses, card and phone numbers; what they
find always counts. Further candidates (credentials, phone numbers without a country
code, spelled-out addresses) are judged by several weak labelers, which look at the
form, at word lists and at the words before. Expectation maximisation over the
votes of all candidates estimates how reliable each labeler is, and a logistic model
trained on the resulting labels decides which candidates are personal data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import saved, text_slices
from revlens.llm.words import text_buffer

RULE_KINDS = ["email", "ip", "card", "phone"]
MODEL_KINDS = ["credential", "local_phone", "spelled_email"]

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind only spares attempts from inside a run of digits that has failed as a whole.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_VALUE = r"\s{0,3}[=:]\s{0,3}\"?([^\s\"=]{6,}+)|\b([A-Z]{4}[0-9A-Z]{16})\b"
_CREDENTIAL = re.compile(r"\b([A-Za-z_]{2,}+)" + _VALUE)
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![\w.-])")
_SPELLED = re.compile(r"\b[A-Za-z0-9._-]{2,40} ?[(\[]?\bat\b[)\]]? ?[A-Za-z0-9-]{2,40} ?[(\[]?\bdot\b[)\]]? ?[A-Za-z]{2,10}\b")

#: Names that announce a credential, endings of mail domains, and words before contact data.
CREDENTIAL_NAMES = {"password", "passwd", "pwd", "token", "secret", "api_key", "apikey", "access_key", "auth"}
# Looked for first, as a value such as an address may hold a credential with a name of its own.
_NAMED_CREDENTIAL = re.compile(r"\b([A-Za-z_]{2,}+)(?=\s{0,3}[=:])(?:"
                               + "|".join(f"(?<=(?i:{name}))" for name in sorted(CREDENTIAL_NAMES)) + ")" + _VALUE)
MAIL_ENDINGS = {"com", "org", "net", "edu", "gov", "info", "de", "fr", "es", "uk", "eu", "io"}
CONTACT_WORDS = {"tel", "phone", "telephone", "call", "fax", "mobile", "contact", "mail", "email", "telefon",
                 "téléphone", "teléfono", "login", "credentials", "reach"}
LABELERS = 4
#: Which labeler knows names and endings, and how many features a span has of its own.
KNOWN_NAMES, SHAPES = 1, 3


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    total = sum(int(c) for c in digits[::-2]) + sum(sum(divmod(2 * int(c), 10)) for c in digits[-2::-2])
    return total % 10 == 0


def _announces_credential(name: str) -> bool:
    return any(name == known or name.endswith(f"_{known}") for known in CREDENTIAL_NAMES)


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) that the plain rules find, by kind and start."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL_PART:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            found.append(("email", begin, domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if 13 <= len(match[0]) and 13 <= len(digits := _digits(match[0])) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def candidate_spans(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int, int]]:
    """Further candidates (kind, start, end, votes) that overlap no span in ``taken``.

    ``votes`` has a digit from 0 (against) over 1 (no opinion) to 2 (for) per labeler, in base 3, and
    above them a bit for each feature of the span itself.
    """
    found = []
    covered = bytearray(len(text))
    for _, start, end in taken:
        covered[start:end] = b"\1" * (end - start)

    def add(kind: str, start: int, end: int, form: int, listed: int) -> None:
        if covered.find(1, start, end) >= 0:
            return
        covered[start:end] = b"\1" * (end - start)
        value = text[start:end]
        before = re.findall(r"\w+", text[max(0, start - 40):start].lower())[-3:]
        context = 2 if CONTACT_WORDS & set(before) or CREDENTIAL_NAMES & set(before) else 1
        kinds = sum((any(c.isdigit() for c in value), any(c.isupper() for c in value), any(c.islower() for c in value)))
        varied = 2 if len(set(value)) >= 8 and (kinds >= 2 or kind != "credential") else 0
        shape = ("/" in value) + 2 * (2 * sum(map(str.isdigit, value)) >= len(value)) + 4 * (len(value) >= 24)
        found.append((kind, start, end, form + 3 * listed + 9 * context + 27 * varied + 81 * shape))

    for match in chain(_NAMED_CREDENTIAL.finditer(text), _CREDENTIAL.finditer(text)):
        group = 2 if match[2] else 3
        name, value = (match[1] or "").lower(), match[group]
        mixed = any(c.isdigit() for c in value)
        if mixed:
            add("credential", *match.span(group), 2 if len(value) >= 12 else 0,
                2 if _announces_credential(name) else 0 if name else 1)
    for match in _LOCAL_PHONE.finditer(text):
        size = len(_digits(match[0]))
        add("local_phone", *match.span(), 2 if 9 <= size <= 11 else 0, 2 if "(" in match[0] else 1)
    if " dot " in text or "dot)" in text or "dot]" in text:
        for match in _SPELLED.finditer(text):
            add("spelled_email", *match.span(), 2 if re.search(r"[(\[]", match[0]) else 1,
                2 if match[0].rsplit(None, 1)[-1].lower() in MAIL_ENDINGS else 0)
    return found


def _joined(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in spans)


def find_candidates(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per document: rule spans as text, their counts, and further candidates with their votes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(256, dtype=bool)
        marks[[ord(c) for c in "@0123456789"]] = True
        for batch in text_slices(batches, text):
            data, offsets = text_buffer(batch.column(text))
            at = np.flatnonzero(marks[np.frombuffer(data, np.uint8)])
            has = np.diff(np.searchsorted(at, offsets)) > 0
            base, counts, more = [], np.zeros((batch.num_rows, len(RULE_KINDS)), np.int64), []
            for i in range(batch.num_rows):
                value = data[offsets[i]:offsets[i + 1]]
                # Every kind has a digit or an @ but the spelled-out address.
                if not has[i] and b"dot" not in value:
                    base.append("")
                    more.append([])
                    continue
                value = value.decode("utf-8", "replace")
                spans = rule_spans(value)
                for kind, _, _ in spans:
                    counts[i, RULE_KINDS.index(kind)] += 1
                base.append(_joined(spans))
                extra = sorted(candidate_spans(value, spans), key=lambda x: (MODEL_KINDS.index(x[0]), x[1]))
                more.append([{"span": _joined([x]), "votes": x[3]} for x in extra])
            yield pa.RecordBatch.from_arrays(
                [batch.column(doc_id), pa.array(base, pa.string()), *[pa.array(c) for c in counts.T],
                 pa.array(more, pa.list_(pa.struct([("span", pa.string()), ("votes", pa.int32())])))],
                ["_id", "_base", *[f"n_{kind}" for kind in RULE_KINDS], "_more"])

    kind = docs.schema[doc_id].dataType.simpleString()
    counts = ", ".join(f"n_{kind} bigint" for kind in RULE_KINDS)
    return docs.select(doc_id, text).mapInArrow(
        find, f"_id {kind}, _base string, {counts}, _more array<struct<span:string,votes:int>>")


def labeler_reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation over distinct vote patterns.

    ``votes`` has a row per pattern with 0, 1 or 2 per labeler. Returns the
    probability that each pattern is personal data, and the probability of each
    vote of each labeler (labeler, class, vote). The labeler of known names fixes which class is
    which: the start trusts it, and the majority where it has no opinion. Every labeler counts as
    better than chance or as none, so that the classes cannot change places.
    """
    known = votes[:, KNOWN_NAMES] - 1.0
    likely = 1 / (1 + np.exp(-2 * np.where(known != 0, 2 * known, (votes - 1.0).sum(1))))
    table = np.zeros((votes.shape[1], 2, 3))
    for _ in range(rounds):
        weight = np.stack([counts * (1 - likely), counts * likely])
        for k in range(votes.shape[1]):
            # One imagined vote of each sort, two where the labeler is right, keeps the classes apart.
            prior = np.array([[2.0, 1, 1], [1, 1, 2]])
            table[k] = prior + np.stack([np.bincount(votes[:, k], w, 3) for w in weight])
            table[k] /= table[k].sum(1, keepdims=True)
            if table[k, 1, 2] < table[k, 0, 2] or table[k, 1, 0] > table[k, 0, 0]:
                table[k] = table[k].mean(0)
        # Neither class is taken for the rarer one beforehand: a corpus may have mostly links or mostly secrets.
        logs = sum(np.log(table[k][:, votes[:, k]]) for k in range(votes.shape[1]))
        likely = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return likely, table


def train_span_classifier(features: np.ndarray, target: np.ndarray, counts: np.ndarray,
                          rounds: int = 500, decay: float = 1e-2) -> np.ndarray:
    """Weights of a logistic model fitted to probabilities, each row counted ``counts`` times."""
    weights, share = np.zeros(features.shape[1]), counts / max(counts.sum(), 1)
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-features @ weights))
        weights -= features.T @ ((guess - target) * share) + decay * weights / 10
    return weights


def accepted_patterns(found: DataFrame) -> list[str]:
    """Pairs of kind and votes that the trained classifier takes for personal data.

    Works on the counts of the patterns, at most 648 for each of three kinds, over all documents.
    """
    rows = (found.select(F.explode("_more").alias("c"))
            .groupBy(F.substring_index("c.span", ":", 1).alias("kind"), "c.votes").count().collect())
    if not rows:
        return []
    votes = np.array([[r["votes"] // 3**k % 3 for k in range(LABELERS)] for r in rows])
    counts = np.array([r["count"] for r in rows], dtype=float)
    likely, _ = labeler_reliabilities(votes, counts)
    kinds = np.array([[r["kind"] == kind for kind in MODEL_KINDS] for r in rows], dtype=float)
    shapes = np.array([[r["votes"] // 3**LABELERS >> k & 1 for k in range(SHAPES)] for r in rows])
    features = np.column_stack([votes == 2, votes == 0, shapes, kinds]).astype(float)
    # Personal data and other candidates weigh the same together, however rare one of them is.
    mass = [max((counts * x).sum(), 1e-9) for x in (likely, 1 - likely)]
    weights = train_span_classifier(features, likely, counts * (likely / mass[0] + (1 - likely) / mass[1]))
    return [f"{r['kind']}:{r['votes']}" for r, score in zip(rows, features @ weights, strict=True) if score > 0]


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in each text.

    Returns one row per input row: the id column; ``n_email``, ``n_ip``, ``n_card``
    and ``n_phone``, counting what the rules find; ``base_spans``, those spans as
    kind:start:end joined by commas; and ``spans``, with the classifier's spans
    after them. Positions count characters, end exclusive. A null or empty text has none.
    """
    found = saved(find_candidates(docs, doc_id, text))
    accepted = F.array(*[F.lit(x) for x in accepted_patterns(found)]).cast("array<string>")

    def name(c: Column) -> Column:
        return F.concat_ws(":", F.substring_index(c["span"], ":", 1), c["votes"].cast("string"))

    more = F.transform(F.filter("_more", lambda c: F.array_contains(accepted, name(c))), lambda c: c["span"])
    spans = F.array_join(F.concat(F.filter(F.array("_base"), lambda s: s != ""), more), ",")
    return found.select(F.col("_id").alias(doc_id), *[f"n_{kind}" for kind in RULE_KINDS],
                        F.col("_base").alias("base_spans"), spans.alias("spans"))
