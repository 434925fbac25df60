"""Personal data in texts: patterns propose spans, boosted trees decide on the doubtful ones.

Strict patterns with their checks find e-mail addresses, IP addresses, card and phone numbers; these
spans always count. Wide patterns propose other spellings, such as "name (at) host (dot) org". All
proposals are described by a few yes-or-no FEATURES of their format and context. The trees learn from
the strict patterns' hits and near misses in all texts, from wide card numbers, and from rows of round
figures that look like phone numbers. Whether a proposal is right is told by its digits, which are no
feature. As equal descriptions are counted together first, that takes a table of a few hundred rows. A
wide proposal counts down to the lowest score above which, at every score, PRECISION of the proposals
of its kind that were held out from learning are right.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyrecon.llm.frames import once

KINDS = ["email", "ip", "card", "phone"]
# Of each kind: a cheap sign that a text may hold one, and the pattern. A search for addresses begins
# only where a word or number does, and repeated groups give nothing back: long runs take linear time.
STRICT = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": (r"[0-9][\x20-]?[0-9]", r"[0-9]([\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
WIDE = {
    "email": (r"[(\[]at[)\]]", r"(?i)[a-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[a-z0-9-]{1,63}( ?(\.|[(\[]dot[)\]]) ?[a-z0-9-]{2,63}){1,4}"),
    "ip": (r"[0-9a-fA-F]:[0-9a-fA-F]", r"([0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"),
    "card": (r"[0-9]{4}[._/][0-9]{4}", r"[0-9]{4}([._/][0-9]{4}){3}"),
    "phone": (r"[0-9]{3}[\x20.-][0-9]{4}", r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}"),
}
OCTET = r"0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
CUES = {"email": r"(?i)mail|contact|write", "ip": r"(?i)\bip\b|host|address", "card": r"(?i)card|visa|account", "phone": r"(?i)tel|phone|call|fax|mobile"}
FEATURES = ["glued", "cued", "usual", "marked", *KINDS]
FIGURES = (False, False, True, False, *(k == "phone" for k in KINDS))  # a clean row of numbers
TREES, RATE, PRECISION, HELD_OUT = 12, 0.5, 0.98, 0.25
CONTEXT = 24


def luhn(digits: Column) -> Column:
    """Whether the digits' weighted sum ends in 0."""

    def value(k: Column) -> Column:
        digit = F.substring(digits, -k, F.lit(1)).cast("int")
        return F.when(k % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, k: total + value(k)) % 10 == 0


def checked(kind: str, value: Column) -> Column:
    """Whether a match of the strict pattern is an instance of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def proposed(text: Column, kind: str, strict: bool) -> Column:
    """All matches of a pattern, leftmost first and without overlaps, with their code points and FEATURES."""
    sign, pattern = (STRICT if strict else WIDE)[kind]
    digits = lambda value: F.length(F.regexp_replace(value, "[^0-9]", ""))
    usual = {"card": lambda v: digits(v) == 16, "phone": lambda v: digits(v).between(10, 12)}.get(kind, lambda v: F.length(v) <= 64)

    def described(match: Column, start: Column) -> Column:
        value, before, after = match["value"], F.right(match["gap"], F.lit(CONTEXT)), F.left(match["next"], F.lit(1))
        good = checked(kind, value) if strict or kind in ("card", "phone") else F.lit(True)
        fields = {
            "start": start,
            "end": start + F.length(value),
            "strict": F.lit(strict),
            "checked": good,
            "glued": before.rlike("[A-Za-z0-9]$") | after.rlike("^[A-Za-z0-9]"),
            "cued": before.rlike(CUES[kind]),
            "usual": usual(value),
            "marked": value.rlike("[()-]") if kind == "phone" else F.lit(True),
            "round": value.rlike("00$"),
            **{k: F.lit(k == kind) for k in KINDS},
        }
        return F.struct(*(c.alias(name) for name, c in fields.items()))

    def placed(matches: Column) -> Column:
        none = F.filter(F.array(described(matches[0], F.lit(0))), lambda _: F.lit(False))
        add = lambda done, match: once(
            done["at"] + F.length(match["gap"]),
            lambda start: F.struct((start + F.length(match["value"])).alias("at"), F.concat(done["spans"], F.array(described(match, start))).alias("spans")),
        )
        return F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])

    def zipped(values: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        fields = lambda gaps: F.transform(values, lambda v, k: F.struct(v.alias("value"), gaps[k].alias("gap"), gaps[k + 1].alias("next")))
        return F.when(F.size(values) > 0, once(gaps, fields))

    values = F.when(text.rlike(sign), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    matches = once(values, zipped)
    return once(matches, lambda m: F.when(F.size(m) > 0, placed(m)))


def proposals(text: Column) -> Column:
    every = [proposed(text, kind, strict) for strict in (True, False) for kind in KINDS]
    return F.flatten(F.filter(F.array(*every), lambda spans: spans.isNotNull()))


@dataclass(frozen=True)
class Trees:
    """Boosted trees of two levels: (feature, (feature, value if not, value if so) if not, the same if so)."""

    trees: list[tuple]
    thresholds: dict[str, float]

    def score(self, span: Column) -> Column:
        def side(branch: tuple) -> Column:
            feature, no, yes = branch
            return F.when(span[feature], yes).otherwise(no)

        return sum((F.when(span[f], side(yes)).otherwise(side(no)) for f, no, yes in self.trees), F.lit(0.0))

    def accepts(self, span: Column) -> Column:
        limit = F.coalesce(*(F.when(span[kind], F.lit(t)) for kind, t in self.thresholds.items()))
        return F.when(span["strict"], span["checked"]).otherwise(span["checked"] & (self.score(span) >= limit))


def boosted(x: np.ndarray, right: np.ndarray, wrong: np.ndarray, held_right: np.ndarray, held_wrong: np.ndarray) -> Trees:
    """Trees for descriptions x (rows of FEATURES) that were right and wrong so many times; the held ones set the thresholds."""
    weight, total, trees = right + wrong, np.zeros(len(x)), []

    def best(rows: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> tuple[float, int, float, float]:
        found = []
        for k in range(len(FEATURES)):
            sides = [rows & ~x[:, k], rows & x[:, k]]
            sums = [(gradient[s].sum(), curvature[s].sum() + 1) for s in sides]
            found.append((sum(g * g / h for g, h in sums), -k, *(float(RATE * g / h) for g, h in sums)))
        return max(found)

    for _ in range(TREES):
        odds = 1 / (1 + np.exp(-total))
        gradient, curvature = right - weight * odds, weight * odds * (1 - odds)
        options = []
        for k in range(len(FEATURES)):
            no, yes = best(~x[:, k], gradient, curvature), best(x[:, k], gradient, curvature)
            options.append((no[0] + yes[0], -k, no, yes))
        _, k, no, yes = max(options)
        trees.append((FEATURES[-k], *((FEATURES[-s[1]], s[2], s[3]) for s in (no, yes))))
        for rows, side in ((~x[:, -k], no), (x[:, -k], yes)):
            total[rows] += np.where(x[rows, -side[1]], side[3], side[2])
    thresholds = {}
    for kind in KINDS:
        own = np.flatnonzero(x[:, FEATURES.index(kind)])
        thresholds[kind] = float("inf")
        for score in sorted(set(total[own].round(9)), reverse=True):
            level = own[total[own].round(9) == score]
            if held_right[level].sum() < PRECISION * (held_right[level] + held_wrong[level]).sum():
                break
            thresholds[kind] = float(score) - 1e-8
    return Trees(trees, thresholds)


def learn(texts: DataFrame, text_col: str = "text") -> Trees:
    """Trees from all proposals in the texts of which the digits tell whether they are right.

    Each possible description also counts as right once in a thousand. Clean rows of numbers are as often
    wrong as right at least: the phone numbers among them are known by their +, which others lack.
    """
    span = F.explode(proposals(texts[text_col])).alias("span")
    known = F.expr("span.strict OR span.card OR span.phone AND span.round AND NOT span.cued")
    right = F.expr("span.checked AND (span.strict OR span.card)").alias("right")
    counted = texts.select(span).where(known).groupBy(*(F.col(f"span.{f}") for f in FEATURES), right).count().collect()
    seen = {tuple(bool(v) for v in r[:-1]): r[-1] for r in counted}  # at most 2^5 for each kind
    x = [(*bits, *(k == kind for k in KINDS)) for kind in KINDS for bits in product([False, True], repeat=4)]
    counts = np.array([[seen.get((*d, good), 0) for good in (True, False)] for d in x])
    counts[x.index(FIGURES), 1] = max(counts[x.index(FIGURES)].max(), 20)
    held = np.random.default_rng(7).binomial(counts, HELD_OUT)
    held[x.index(FIGURES), 1] = max(held[x.index(FIGURES)].max(), 1)
    learnt = counts - held
    return boosted(np.array(x), learnt[:, 0] + 1e-3, learnt[:, 1], held[:, 0] + 1e-3, held[:, 1])


def personal_spans(text: Column, trees: Trees) -> Column:
    """Accepted spans (start, end, strict, kind), by start and then by kind; wide ones never overlap strict ones."""

    def chosen(spans: Column) -> Column:
        strict = F.filter(spans, lambda s: s["strict"])
        clear = lambda s: ~F.exists(strict, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))
        return F.filter(spans, lambda s: s["strict"] | clear(s))

    def named(s: Column) -> Column:
        number = F.coalesce(*(F.when(s[kind], k) for k, kind in enumerate(KINDS)))
        return F.struct(s["start"].alias("start"), number.alias("kind"), s["end"].alias("end"), s["strict"].alias("strict"))

    accepted = F.filter(proposals(text), trees.accepts)
    return F.array_sort(F.transform(once(accepted, chosen), named))


def as_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with [EMAIL], [IP], [CARD] or [PHONE] in place of each span; an overlap goes to the first."""
    marks = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        parts = F.concat(done["parts"], F.array(between, F.when(s["start"] >= done["at"], marks[s["kind"]]).otherwise("")))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row the id, the number of strict spans of each kind, their digest, and all accepted spans.

    A null text is empty. Positions count code points; ends are exclusive. Very long texts are searched
    whole, also where one word or number fills them.
    """
    text = F.coalesce(documents[text_col].cast("string"), F.lit(""))
    rows = documents.select(documents[id_col].alias("id"), text.alias("text"))
    rows = rows.select("id", personal_spans(F.col("text"), learn(rows)).alias("found"))
    strict = F.filter("found", lambda s: s["strict"])
    of = lambda k: F.filter(strict, lambda s: s["kind"] == k)
    counts = [F.size(of(k)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return rows.select(F.col("id").alias(id_col), *counts, F.sha2(as_text(strict), 256).alias("base_sha256"), as_text(F.col("found")).alias("spans"))
