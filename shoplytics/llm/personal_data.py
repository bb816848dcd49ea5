"""Finding personal data by weak supervision.

Patterns propose spans: strict ones, which are always reported, and loose ones,
which need more proof. Several labelers vote on every span: its shape, a
gazetteer, and the words before it. Expectation maximisation over all votes of
the corpus estimates how far each labeler can be trusted, and a classifier
trained on the resulting probabilities decides on the loose spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.sources.sinks import checkpoint_table

KINDS = ("email", "ip", "card", "phone", "secret")  # secrets have no strict pattern
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOOSE = {
    "email": re.compile(r"(?i)\b[a-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[a-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]{1,63}){1,4}\b"),
    "ip": re.compile(r"\b(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}\b"),
    "phone": re.compile(r"(?<![+0-9.-])(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])"),
    # Long runs with both letters and digits.
    "secret": re.compile(r"(?<![\w+/.-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{20,}+={0,2}(?![\w@.]\w)"),
}
# A dot of a loose e-mail address, written out or not.
DOT = re.compile(r" ?(?:\.|[\[(]dot[\])]) ?")

# Words before a span that speak for its kind, and words that speak against any.
CONTEXT = {
    "email": ("mail", "contact", "write", "@"),
    "ip": ("ip", "host", "server", "login"),
    "card": ("card", "visa", "pay", "credit"),
    "phone": ("phone", "tel", "call", "fax", "mobile"),
    "secret": ("token", "secret", "passw", "api_key", "apikey", "api key", "access key", "private key", "bearer", "credential"),
}
AGAINST = ("version", "isbn", "order", "invoice", "section", "page")
CONTEXT_CHARS = 30
# The name that a value is assigned to.
ASSIGNED = re.compile(r"(?:[\w-]+[\"']? ?[:=]|bearer) ?[\"']?$")
# Common top-level domains, first digits of card issuers, and telephone country codes.
TOP_DOMAINS = frozenset("com org net edu gov info io de fr es it uk eu us ca au ch at nl be pl pt br mx jp".split())
CARD_STARTS = ("34", "35", "36", "37", "38", "4", "51", "52", "53", "54", "55", "60", "62", "65")
COUNTRY_CODES = ("1", "20", "27", "30", "31", "32", "33", "34", "36", "39", "4", "5", "6", "7", "8", "9")
# First characters of access keys that well-known services issue.
KEY_STARTS = ("ghp_", "gho_", "glpat-", "sk_live_", "sk-", "AKIA", "AIza", "xoxb-", "xoxp-", "eyJ")

# A loose span is reported if it is personal data with this probability.
SURE = 0.9
LABELERS = ("shape", "gazetteer", "context")
SPANS = "array<struct<kind:int,start:int,end:int,strict:boolean,votes:int,form:int>>"


def passes_luhn(digits: str) -> bool:
    """The check sum that card numbers have."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of all spans of the strict patterns, by kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        ahead = text[end:at]
        start = end + len(ahead.rstrip(LOCAL))
        end = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((0, start, end))
        at = text.find("@", end)
    checks: tuple[tuple[re.Pattern, Callable[[str], bool]], ...] = (
        (IP, lambda s: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in s.split("."))),
        (CARD, lambda s: 12 <= len(d := digits_of(s)) <= 19 and passes_luhn(d)),
        (PHONE, lambda s: 9 <= len(digits_of(s)) <= 15),
    )
    for kind, (pattern, right) in enumerate(checks, 1):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if right(m[0])]
    return found


def loose_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the patterns that need more proof."""
    lower = text.lower()
    wanted = {"email": "at)" in lower or "at]" in lower, "ip": text.count(":") > 6, "phone": True, "secret": True}
    return [
        (KINDS.index(kind), *m.span()) for kind, p in LOOSE.items() if wanted[kind] for m in p.finditer(text)
    ]


def looks_random(span: str) -> bool:
    """Whether a run of letters and digits has no pattern of words, dates or repeats.

    In random text many different characters occur, and letters of either case
    and digits take turns; in names, paths and numbers they stand in groups.
    """
    plain = [c for c in span if c.isalnum()]
    groups = [0 if c.isdigit() else 1 if c.islower() else 2 for c in plain]
    turns = sum(a != b for a, b in zip(groups, groups[1:], strict=False))
    return len(set(plain)) >= 10 and turns * 4 >= len(plain)


def votes_on(text: str, kind: int, start: int, end: int, strict: bool) -> list[int]:
    """One vote per labeler: 0 against, 1 abstains, 2 for."""
    name, span = KINDS[kind], text[start:end]
    before = text[max(0, start - CONTEXT_CHARS) : start].lower()
    context = 2 if any(w in before for w in CONTEXT[name]) else 0 if any(w in before for w in AGAINST) else 1
    if name == "secret":
        # Most random values are ids or hashes: what nothing calls a secret is taken for none.
        name_before = ASSIGNED.search(before)
        known = span.startswith(KEY_STARTS) or bool(name_before and any(w in name_before[0] for w in CONTEXT[name]))
        return [2 if looks_random(span) else 0, 2 if known else 0, 2 if context == 2 else 0]
    digits = digits_of(span)
    if name == "email":
        known = DOT.sub(".", span.lower()).rsplit(".", 1)[-1] in TOP_DOMAINS
    elif name == "ip":
        known = ":" in span or 0 < int(span.split(".")[0][-3:]) < 224
    else:
        known = digits.startswith(CARD_STARTS if name == "card" else COUNTRY_CODES)
    # National telephone numbers have no country code to look up.
    listed = 1 if name == "phone" and not strict else 2 if known else 0
    return [2 if strict else 1, listed, context]


def form_of(text: str, start: int, end: int) -> int:
    """Coarse form of a span: length, separators and neighbours, in 8 * 4 * 4 classes."""
    span = text[start:end]
    marks = min(3, sum(not c.isalnum() for c in span) // 2)
    sides = (start > 0 and not text[start - 1].isspace()) + 2 * (text[end : end + 1].isalnum())
    return min(7, len(span) // 5) * 16 + marks * 4 + sides


def propose(text: str) -> list[dict]:
    """All spans of a text with their votes and form, strict ones first."""
    strict = strict_spans(text)
    taken = sorted(s[1:] for s in strict)
    starts = [s for s, _ in taken]
    out = [(s, True) for s in strict]
    for s in loose_spans(text):
        i = int(np.searchsorted(starts, s[2]))  # strict spans of one kind never nest, so few need a look
        # A secret may hold digits that pass for another kind.
        if KINDS[s[0]] == "secret" or not any(end > s[1] for _, end in taken[max(0, i - len(KINDS)) : i]):
            out.append((s, False))
    rows = []
    for (kind, start, end), sure in out:
        votes = votes_on(text, kind, start, end, sure)
        rows.append(
            {
                "kind": kind, "start": start, "end": end, "strict": sure,
                "votes": votes[0] + 3 * votes[1] + 9 * votes[2], "form": form_of(text, start, end),
            }
        )
    return rows


def estimate(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data.

    ``votes`` has a row per pattern and a column per labeler. Starts from the
    majority and alternates between the labelers' reliabilities and the
    patterns' probabilities.
    """
    chance = np.clip(0.5 + (votes - 1).mean(axis=1) / 2, 0.05, 0.95)
    for _ in range(rounds):
        logs = np.zeros((2, len(votes)))
        for side, weight in enumerate(((1 - chance) * counts, chance * counts)):
            for kind in np.unique(kinds):
                own = kinds == kind
                logs[side, own] += np.log((weight[own].sum() + 1) / (counts[own].sum() + 2))
            for labeler in range(votes.shape[1]):
                often = np.bincount(votes[:, labeler], weight, 3) + 1
                # A labeler is taken to be right more often than wrong.
                often[2 * side] = max(often[2 * side], often[2 - 2 * side])
                often[1] = 0  # an abstention is no evidence
                reliability = often / often.sum()
                reliability[1] = 1
                logs[side] += np.log(reliability)[votes[:, labeler]]
        chance = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return chance


def features(kinds: np.ndarray, votes: np.ndarray, forms: np.ndarray) -> np.ndarray:
    """Indicator columns for kind, form and the votes."""
    parts = [(kinds, len(KINDS)), (forms // 16, 8), (forms // 4 % 4, 4), (forms % 4, 4)]
    parts += [(votes[:, i], 3) for i in range(votes.shape[1])]
    return np.concatenate([np.eye(n)[values] for values, n in parts], axis=1)


def fit_classifier(x: np.ndarray, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (counts * (chance - p)) - weights
        curve = (x * (counts * p * (1 - p) + 1e-9)[:, None]).T @ x + np.eye(len(weights))
        weights += np.linalg.solve(curve, gradient)
    return weights


def split_votes(packed: np.ndarray) -> np.ndarray:
    return np.stack([packed // 3**i % 3 for i in range(len(LABELERS))], axis=1)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of personal data in every text.

    Returns the id and ``spans``, an array of ``kind``, ``start``, ``end`` (code
    points, end exclusive) and ``strict``, by start, then kind. Spans of the
    strict patterns are always in it; loose ones if the classifier takes them
    for personal data. Null and empty texts have none.
    """

    @F.arrow_udf(SPANS)
    def proposed(texts: pa.Array) -> pa.Array:
        return pa.array([propose(t.as_py() or "") for t in texts], SPAN_TYPE)

    spans = checkpoint_table(
        docs.select(F.col(id_col).alias("id"), proposed(F.col(text_col)).alias("spans")), "proposed spans"
    )
    # At most 5 kinds * 27 votes * 128 forms, however large the corpus.
    seen = (
        spans.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes", "s.form").count().collect()
    )
    kinds, votes, forms, counts = (np.array([r[i] for r in seen], np.int64) for i in range(4))
    accepted = F.array().cast("array<int>")
    if len(seen):
        votes_of = split_votes(votes)
        x = features(kinds, votes_of, forms)
        weights = fit_classifier(x, estimate(kinds, votes_of, counts), counts)
        good = x @ weights > np.log(SURE / (1 - SURE))
        accepted = F.array(*(F.lit(int(k * 10_000 + v * 200 + f)) for k, v, f in zip(kinds[good], votes[good], forms[good], strict=True))) if good.any() else accepted
    code = lambda s: s["kind"] * 10_000 + s["votes"] * 200 + s["form"]
    kept = F.filter("spans", lambda s: s["strict"] | F.array_contains(accepted, code(s)))
    names = F.array(*(F.lit(k) for k in KINDS))
    ordered = F.array_sort(F.transform(kept, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["strict"].alias("strict"))))
    return spans.select(
        F.col("id").alias(id_col),
        F.transform(
            ordered,
            lambda s: F.struct(
                F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strict"].alias("strict")
            ),
        ).alias("spans"),
    )


SPAN_TYPE = pa.list_(
    pa.struct(
        [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()), ("votes", pa.int32()), ("form", pa.int32())]
    )
)
