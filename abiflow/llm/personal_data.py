"""Find personal data and credentials in texts by combining weak labelers.

Addresses, card and phone numbers have exact patterns and are always
reported.  Secrets, local phone numbers and names have none: candidates for
them are judged by labelers that look at their form, at word lists and at the
context.  How far each labeler can be trusted is estimated from how they agree
over all texts, and a classifier learned from that decides on each candidate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abiflow.session import materialize, ship_package, table

BASE_KINDS = ("email", "ip", "card", "phone")
WEAK_KINDS = ("secret", "local_phone", "name")
#: Least probability for a candidate to be reported.
ACCEPT = 0.5

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: A token whose parts are joined by dots, one of them long, such as a JSON web token.
_DOTTED = r"(?=[A-Za-z0-9_.-]*?[A-Za-z0-9_-]{12})[A-Za-z0-9_-]++(?:\.{1,2}[A-Za-z0-9_-]++)++"
_CANDIDATES = {
    "secret": re.compile(rf"(?<![A-Za-z0-9+/_.-])(?:{_DOTTED}|[A-Za-z0-9+/_-]{{12,}}+)={{0,2}}(?![A-Za-z0-9@]|\.[A-Za-z0-9])"),
    "local_phone": re.compile(r"(?<![0-9.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-]|\.[A-Za-z0-9])"),
    "name": re.compile(r"(?<!\w)[A-Z][a-z]+\.? [A-Z][a-z]+(?: [A-Z][a-z]+)?(?!\w)"),
}
_FORMS = {
    "secret": re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_\w{20,}|sk-\w{16,}|xox[abpr]-[\w-]{10,}|AIza[\w-]{30,}|[0-9a-f]{16,}|(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).{20,}"),
    "local_phone": re.compile(r"\([2-9][0-9]{2}\) ?[0-9]{3}-[0-9]{4}|([2-9][0-9]{2})([-.])[0-9]{3}\2[0-9]{4}"),
    "name": re.compile(r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Señor|Señora|Monsieur|Madame)\.? .*"),
}
#: Words that name a kind of data, and frequent given names.
_LISTED = {
    "secret": "password passwd pwd secret token apikey api_key access_key private_key credential credentials bearer auth passwort contraseña".split(),
    "local_phone": "phone tel telephone mobile cell fax call telefon téléphone teléfono".split(),
    "name": (
        "james mary john patricia robert jennifer michael linda william elizabeth david barbara richard susan joseph jessica thomas sarah "
        "charles karen anna peter hans klaus maria jose juan carlos pierre jean marie sophie emma paul laura julia martin daniel"
    ).split(),
}
_CONTEXT = {
    "secret": re.compile(r"[=:]\s*[\"']?$"),
    "local_phone": re.compile(r"(?:\bat|\bon|:|\bunder|#)\s*$", re.I),
    "name": re.compile(r"(?:\bdear|\bname is|\bname:|\bby|\bsigned|\bcontact|\bregards,)\s*$", re.I),
}
_WORD = re.compile(r"\w+")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans with an exact pattern: the leftmost of each kind that don't overlap."""
    found, end = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                end = m.end()
                found.append(("email", start, end))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 13 else ""
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


def _vote(yes: bool, no: bool) -> int:
    return 2 if yes else 0 if no else 1


def votes(kind: str, text: str, start: int, end: int) -> tuple[int, ...]:
    """What each labeler says of a candidate: 0 no, 1 nothing, 2 yes."""
    value, before = text[start:end], text[max(0, start - 40) : start]
    words = [w.lower() for w in _WORD.findall(value if kind == "name" else before)]
    parts = value.split(".") if kind == "secret" else [value]
    form = any(map(_FORMS[kind].fullmatch, parts))
    listed = any(w in _LISTED[kind] for w in words[-3:])
    context = _CONTEXT[kind].search(before) is not None
    if kind == "secret":
        longest = max(parts, key=len)
        digits = any(map(str.isdigit, longest))
        return _vote(form, not digits), _vote(listed, False), _vote(context, False), _vote(digits and len(set(longest)) >= 8, not digits)
    if kind == "local_phone":
        return _vote(form, not form), _vote(listed, False), _vote(context, False), 1
    return _vote(form, False), _vote(listed, not listed), _vote(context, before.rstrip()[-1:] in ("", ".", "!", "?")), 1


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, votes as one number) of spans that don't overlap those `taken`."""
    found = []
    for kind, pattern in _CANDIDATES.items():
        for m in pattern.finditer(text):
            start, end = m.span()
            if kind == "secret" and (m[0].isalpha() or not re.search("[A-Za-z]", m[0])):
                continue
            if not any(start < e and s < end for _, s, e in taken):
                code = 0
                for vote in votes(kind, text, start, end):
                    code = 3 * code + vote
                found.append((kind, start, end, code))
    return found


#: Expected chance of each vote (no, nothing, yes) for what isn't and what is personal data.
_EXPECTED = np.array([[0.5, 0.45, 0.05], [0.1, 0.4, 0.5]])
#: How much that weighs against the data for each labeler; a known form speaks for itself.
_WEIGHT = np.array([20, 1, 1, 1])


def reliabilities(vote: np.ndarray, count: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data (expectation-maximisation).

    `vote` has a row for each pattern and a column for each labeler; `count`
    says how often each was seen.  A labeler's chance of each vote, given the
    truth, is estimated from them all; what is expected of it beforehand keeps a
    weight, so that a rare kind of evidence keeps its meaning.
    """
    said = vote[:, :, None] == np.arange(3)
    chance = np.repeat(_EXPECTED[:, None, :], vote.shape[1], axis=1)
    prior = np.array([0.8, 0.2])
    for _ in range(rounds):
        score = np.log(prior) + np.einsum("pkv,ckv->pc", said, np.log(chance))
        truth = np.exp(score - score.max(axis=1, keepdims=True))
        truth /= truth.sum(axis=1, keepdims=True)
        weight = truth * count[:, None]
        prior = (weight.sum(axis=0) / weight.sum() + np.array([0.8, 0.2])) / 2
        seen = np.einsum("pc,pkv->ckv", weight, said) + (weight.sum(axis=0) + 10)[:, None, None] * _WEIGHT[: vote.shape[1], None] * _EXPECTED[:, None, :]
        chance = seen / seen.sum(axis=2, keepdims=True)
    return truth[:, 1]


def classified(patterns: pd.DataFrame, steps: int = 300) -> np.ndarray:
    """Probability of each (kind, code) pattern by a logistic model of its votes.

    Learned from the estimated truth of all candidates, kind by kind.
    """
    result = np.zeros(len(patterns))
    code = patterns["code"].to_numpy()
    vote = np.stack([code // 27, code // 9 % 3, code // 3 % 3, code % 3], axis=1)
    for kind in patterns["kind"].unique():
        of = (patterns["kind"] == kind).to_numpy()
        count = patterns["n"].to_numpy(float)[of]
        truth = reliabilities(vote[of], count)
        given = np.concatenate([vote[of] == 0, vote[of] == 2, np.ones((of.sum(), 1))], axis=1).astype(float)
        weight, share = np.zeros(given.shape[1]), count / count.sum()
        for _ in range(steps):
            now = 1 / (1 + np.exp(-given @ weight))
            bend = (given * (share * now * (1 - now))[:, None]).T @ given + 1e-3 * np.eye(len(weight))
            step = np.linalg.solve(bend, given.T @ (share * (truth - now)) - 1e-3 * weight)
            weight += np.clip(step, -1, 1)
            if np.abs(step).max() < 1e-6:
                break
        result[of] = 1 / (1 + np.exp(-given @ weight))
    return result


def personal_spans(documents: DataFrame, id_column: str = "doc_id", text: str = "text", accept: float = ACCEPT) -> DataFrame:
    """Find personal data in every text.

    One row per input row: the id, `base` and `spans` (arrays of kind, start,
    end; in characters, end exclusive).  `base` holds e-mail and IP addresses,
    card and phone numbers; `spans` adds secrets, local phone numbers and
    names that the learned classifier accepts.  Both are sorted by kind, in
    that order, then start.  A null text has none.

    Texts are read once.  What goes to the driver are the counts of the vote
    patterns, at most 81 for each kind.
    """
    ship_package(documents.sparkSession)
    source = documents.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
    span = "struct<kind: string, start: bigint, end: bigint>"

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            base = [base_spans(t or "") for t in frame["text"]]
            more = [candidates(t or "", b) for t, b in zip(frame["text"], base)]
            yield pd.DataFrame(
                {
                    "id": frame["id"],
                    "base": [[dict(zip(("kind", "start", "end"), s)) for s in b] for b in base],
                    "more": [[dict(zip(("kind", "start", "end", "code"), s)) for s in m] for m in more],
                }
            )

    kind = source.schema["id"].dataType.simpleString()
    found = materialize(
        source.mapInPandas(run, f"id {kind}, base array<{span}>, more array<struct<kind: string, start: bigint, end: bigint, code: int>>")
    )
    patterns = found.select(F.explode("more").alias("m")).groupBy("m.kind", "m.code").agg(F.count("*").alias("n")).toPandas()
    accepted = patterns[classified(patterns) >= accept] if len(patterns) else patterns
    names = F.array(*(F.lit(f"{k} {c}") for k, c in zip(accepted["kind"], accepted["code"]))).cast("array<string>")
    extra = F.filter("more", lambda m: F.array_contains(names, F.concat_ws(" ", m["kind"], m["code"])))
    order = F.array(*map(F.lit, WEAK_KINDS))
    extra = F.array_sort(F.transform(extra, lambda m: F.struct(F.array_position(order, m["kind"]).alias("k"), m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind"))))
    extra = F.transform(extra, lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return found.select(F.col("id").alias(id_column), "base", F.concat("base", extra).alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in every document under `root`."""
    found = personal_spans(table(spark, root, "documents"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
