"""Personal data in texts: strict patterns, and boosted trees for what is written another way.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual form are found by pattern and
check. Wider patterns then propose further spans of the same kinds, also overlapping ones: numbers without a country
code, spelled-out addresses, card numbers with a slip. A candidate may begin at every group of digits, and ends
both after the longest run and after a usual grouping, so a number next to another one is proposed by itself too.
Boosted trees judge these candidates by their form and by the text around them. Per kind, the threshold is the
lowest at which ``PRECISION`` of the accepted examples held back from training were right. Accepted candidates are
taken from the surest on, each unless it overlaps one taken before.

The trees learn from ``EXAMPLES`` made-up sentences, so fitting doesn't depend on the texts. Every text is
judged by itself with built-in functions; nothing is shuffled. Positions are code points, ends exclusive. A null
text is empty. Repeated rows get equal spans; other columns are carried along, but for ``pii``, which is replaced.
"""

from __future__ import annotations

import functools
import itertools
import random
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
EXAMPLES = 4000
PRECISION = 0.98
AROUND = 24
# Possessive forms of the usual patterns: the same matches, without backtracking into long runs.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WIDE = {
    "email": [r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?: ?(?:@|[\[(] ?at ?[\])]) ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(] ?dot ?[\])] ?| dot )[A-Za-z0-9-]++)++"
              r"| at [A-Za-z0-9-]++(?: dot [A-Za-z0-9-]++)++)"],
    "ip": [r"(?<![0-9.])[0-9]{1,3}(?: ?(?:\.|\[\.\]) ?[0-9]{1,3}){3}(?![0-9])"],
    "card": [r"(?<![0-9A-Za-z])[0-9](?:[ .-]?[0-9]){12,18}+(?![0-9A-Za-z])",
             # Four fours, 4-6-5, one run.
             r"(?<![0-9A-Za-z])(?:[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{5}|[0-9]{13,19})(?![0-9A-Za-z])"],
    "phone": [r"(?<![0-9A-Za-z])[(]?[0-9](?:[ ().-]{0,2}+[0-9]){6,14}+(?![0-9A-Za-z])",
              # 3-3-4 with or without brackets and a leading 1, pairs or blocks after a zero, one run.
              r"(?<![0-9A-Za-z])(?:(?:1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ .-][0-9]{2}){4}"
              r"|(?:\(?0[0-9]{1,2}\)?[ -][0-9]{3,4}|\(?0[0-9]{3,4}\)?[ -][0-9]{3})[ -]?[0-9]{3,4}|[0-9]{7,15})(?![0-9A-Za-z])"],
}
# Quick tests that hold wherever the pattern has a match that can pass: most texts need no closer look.
STRICT_NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]{3}|[0-9][ -][0-9]", "phone": r"\+[0-9]"}
WIDE_NEEDS = {"email": r"@|dot|[\[(] ?at ?[\])]", "ip": r"[0-9] ?\[?\.", "card": "[0-9]{3}|[0-9][ .-][0-9]", "phone": r"[0-9][ ().-]{0,2}[0-9]"}
FEATURES = ["kind", "digits", "length", "groups", "luhn", "first_group", "longest_group", "opens", "dots", "spelled",
            "names_kind", "names_other", "glued_before", "glued_after", "number_before", "usual"]


def spans(text: Column, kind: str, pattern: str, needed: str, overlapping: bool = False) -> Column:
    """Matches as structs of start, kind's place, end and value: leftmost ones, or one from every possible start.

    ``needed`` is a pattern found in every text with a match. A pattern for ``overlapping`` matches has no groups.
    """
    if overlapping:  # only the first character is used up
        pattern = f"(?=({pattern}))."
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(int(overlapping)))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value"))
    nothing = F.expr("CAST(array() AS array<struct<start: int, kind: int, end: int, value: string>>)")
    start = F.struct(F.lit(0).alias("at"), nothing.alias("found"))

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + F.char_length(part["gap"])
        end = begin + F.coalesce(F.char_length(part["value"]), F.lit(0))
        one = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct((begin + 1 if overlapping else end).alias("at"), F.when(part["value"].isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(one))).alias("found"))

    return F.when(text.rlike(needed), F.aggregate(parts, start, add, lambda done: done["found"])).otherwise(nothing)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def strict_spans(text: Column) -> Column:
    """The spans of all kinds that pass their check."""
    n = lambda s: F.length(digits_of(s["value"]))
    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2}|)(?:\.|$)){4}$"),
        "card": lambda s: n(s).between(14, 19) & luhn(digits_of(s["value"])),
        "phone": lambda s: n(s).between(10, 15),
    }
    return F.concat(*[F.filter(spans(text, k, STRICT[k], STRICT_NEEDS[k]), checks[k]) for k in KINDS])


def candidate_features(text: Column, span: Column) -> Column:
    """Form and surroundings of one candidate as a struct of the doubles in ``FEATURES``."""
    value, digits = span["value"], digits_of(span["value"])
    before = F.lower(F.substring(text, F.greatest(span["start"] - AROUND + 1, F.lit(1)), F.least(span["start"], F.lit(AROUND))))
    after = F.substring(text, span["end"] + 1, F.lit(2))
    groups = F.filter(F.split(value, "[^0-9]+", -1), lambda g: g != "")
    own = F.element_at(F.array(*[F.lit(p) for p in (
        "mail|write to|contact|schreib|courrier|correo", r"\bip\b|host|server|address|login from",
        "card|visa|master|amex|karte|carte|tarjeta", r"phone|tel|call|fax|mobile|cell|whats|ruf|appel|llama")]), span["kind"] + 1)
    one = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    columns = {
        "kind": span["kind"], "digits": F.length(digits), "length": F.char_length(value), "groups": F.size(groups),
        "luhn": one(luhn(digits)), "first_group": F.length(F.coalesce(F.get(groups, F.lit(0)), F.lit(""))),
        "longest_group": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)), "opens": one(value.contains("(")),
        "dots": F.regexp_count(value, F.lit(r"\.")), "spelled": one(value.rlike(r"[\[(] ?(?:at|dot)| dot ")),
        "names_kind": one(F.regexp_like(before, own)),
        "names_other": one(before.rlike(r"order|invoice|isbn|ref\b|\bno\b|number|version|page|price|date|total|serial|\bid\b")),
        "glued_before": one(before.rlike(r"[\p{L}0-9#_=/:$€.-]$")), "glued_after": one(after.rlike(r"^(?:[\p{L}_=/%€$-]|[.,:][0-9]|\[\.)")),
        "usual": one((F.size(groups) > 1) & value.rlike("|".join(f"^{WIDE[k][1]}$" for k in ("card", "phone")))),
        "number_before": F.length(F.regexp_extract(before, r"([0-9]+)[ ().-]{0,2}$", 1)),
    }
    return F.struct(*[columns[f].cast("double").alias(f) for f in FEATURES])


def examples(n: int = EXAMPLES, seed: int = 3) -> list[tuple[str, list[str]]]:
    """Made-up sentences with numbers or addresses, and ``start:end`` of those that are personal data."""
    pick = random.Random(seed)
    d = lambda k: "".join(pick.choice("0123456789") for _ in range(k))
    word = lambda: "".join(pick.choice(["an", "re", "to", "mi", "sel", "der", "ou", "ti"]) for _ in range(pick.randint(1, 4)))
    phone = lambda: pick.choice([f"<({d(3)}) {d(3)}-{d(4)}>", f"<{d(3)}-{d(3)}-{d(4)}>", f"<{d(3)} {d(3)} {d(4)}>"])

    def card() -> str:
        """Two of three have the right check digit, the others a slip."""
        n = [int(c) for c in d(15)]
        right = -sum(x if i % 2 else 2 * x - 9 * (x > 4) for i, x in enumerate(n)) % 10
        n = "".join(map(str, [*n, pick.choice([right, right, (right + 1) % 10])]))
        return f"<{pick.choice([' ', '-', '']).join(n[i:i + 4] for i in range(0, 16, 4))}>"

    abroad = lambda: pick.choice([f"<0{pick.randint(1, 9)} {d(2)} {d(2)} {d(2)} {d(2)}>", f"<0{d(2)} {d(4)} {d(4)}>", f"<1-{d(3)}-{d(3)}-{d(4)}>"])
    number = lambda: pick.choice([d(5), d(3), f"20{d(2)}", f"20{d(2)}-{pick.randint(10, 12)}-{pick.randint(10, 28)}"])
    server = lambda: f"<{pick.randint(11, 223)}[.]{pick.randint(0, 255)}[.]{pick.randint(0, 255)}[.]{pick.randint(1, 254)}>"
    # Between the angle brackets, which are taken out again, stands what is personal.
    personal = [
        lambda: f"{pick.choice(['call', 'phone', 'tel', 'fax', 'mobile', word()])} {phone()}", lambda: f"{pick.choice(['call', word()])} {phone()}",
        lambda: f"{pick.choice(['tel', 'call', word()])} {abroad()}", lambda: f"{pick.choice(['card', 'visa', word()])} {card()}",
        lambda: f"{number()} {phone()}", lambda: f"{phone()} {number()}", lambda: f"{phone()} {phone()}", lambda: f"{number()} {abroad()}",
        lambda: f"{number()} {card()}", lambda: f"{card()} {number()}", lambda: f"{card()} {card()}",
        lambda: f"{pick.choice(['mail', 'contact', word()])} <{word()}.{word()} [at] {word()} [dot] com>",
        lambda: f"{pick.choice(['mail', word()])} <{word()} (at) {word()}.org>", lambda: f"{pick.choice(['write to', word()])} <{word()} at {word()} dot com>",
        lambda: f"{pick.choice(['server', 'ip', word()])} {server()}", lambda: f"{d(1)}. {server()}", lambda: f"{pick.choice([d(1), d(2)])}. {server()}",
    ]
    other = [
        lambda: f"{word()} 20{d(2)}-{pick.randint(10, 12)}-{pick.randint(10, 28)} {pick.randint(10, 23)}", lambda: f"order no {d(pick.randint(7, 16))}",
        lambda: f"{pick.choice(['order', 'ref', 'invoice'])} {d(pick.randint(8, 10))}", lambda: f"isbn 978-{d(1)}-{d(2)}-{d(6)}-{d(1)}",
        lambda: f"{word()} {d(3)}.{d(3)}.{d(3)}", lambda: f"total {d(3)} {d(3)} {d(3)}", lambda: f"{word()}={d(16)}", lambda: f"{word()}-{d(14)}",
        lambda: f"version {d(1)}.{d(2)}.{d(3)} . {d(1)}", lambda: f"{word()} 19{d(2)}-20{d(2)}", lambda: f"{word()} 19{d(2)} 20{d(2)} 20{d(2)}",
        lambda: f"{word()} at {word()}.{word()}", lambda: f"{word()} at {word()}. {word()}", lambda: f"{word()} {d(7)}", lambda: f"{word()} #{d(9)}",
        lambda: f"{word()} {d(pick.randint(20, 30))}", lambda: f"{word()} {d(1)} {d(1)} {d(1)} {d(1)} {d(1)} {d(1)} {d(1)} {d(1)}",
    ]
    made = []
    for i in range(n):
        parts = re.split("[<>]", f"{word()} {word()} {pick.choice(personal if i % 2 else other)()}{pick.choice([' ', '. ', ', '])}{word()}")
        ends = list(itertools.accumulate(map(len, parts)))
        made.append(("".join(parts), [f"{ends[k - 1]}:{ends[k]}" for k in range(1, len(parts), 2)]))
    return made


def wide_spans(text: Column) -> Column:
    """Candidates of all kinds, some of them more than once."""
    return F.concat(*[spans(text, k, pattern, WIDE_NEEDS[k], overlapping=True) for k in KINDS for pattern in WIDE[k]])


@functools.lru_cache(maxsize=4)
def fitted(application: str) -> tuple[BoostedTrees, tuple[float, ...]]:
    """Trees, and the margin from which on a candidate of each kind is accepted; fitted once per application."""
    spark = SparkSession.getActiveSession()
    rows = spark.createDataFrame([(i, t, own) for i, (t, own) in enumerate(examples())], "i int, text string, own array<string>")
    text = F.col("text")
    rows = rows.select("i", "own", "text", F.explode(F.array_distinct(wide_spans(text))).alias("span"))
    label = F.array_contains("own", F.concat_ws(":", "span.start", "span.end")).cast("double").alias("label")
    rows = rows.select("i", "span.start", "span.end", label, candidate_features(text, F.col("span")).alias("f")).select("i", "start", "end", "label", "f.*").cache()
    # Examples alternate between the labels, so every fourth pair is held back.
    held = F.floor(F.col("i") / 2) % 4 == 0
    trees = BoostedTrees.fit(rows.where(~held), FEATURES, "label", rounds=30)
    judged = rows.where(held).select("i", "start", "end", "kind", "label", trees.margin([F.col(f) for f in FEATURES]).alias("margin")).collect()
    rows.unpersist()
    # As in texts, a candidate counts only if no surer one overlaps it.
    taken, chosen = {}, []
    for r in sorted(judged, key=lambda r: (-r["margin"], r["start"] - r["end"], r["kind"], r["start"])):
        others = taken.setdefault(r["i"], [])
        if all(r["end"] <= o["start"] or o["end"] <= r["start"] for o in others):
            others.append(r)
            chosen.append(r)
    cuts = []
    for kind in range(len(KINDS)):
        right, best = 0, float("inf")
        for n, r in enumerate((r for r in chosen if r["kind"] == kind), 1):
            right += r["label"] > 0
            if right >= PRECISION * n and r["margin"] > 0:
                best = r["margin"]
        cuts.append(best - 1e-9)
    return trees, tuple(cuts)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``pii``: ``strict`` spans, and ``all`` with the accepted candidates, in order."""
    spark = docs.sparkSession
    trees, cuts = fitted(spark.sparkContext.applicationId)
    value = F.coalesce(F.col(text), F.lit(""))
    overlaps = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    plain = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    limit = lambda s: F.element_at(F.array(*map(F.lit, cuts)), s["kind"] + 1)

    def judge(s: Column) -> Column:
        f = candidate_features(value, s)
        return F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), f.alias("f"))

    margin = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
                                (trees.margin([s["f"][f] for f in FEATURES]) - limit(s)).alias("sure"))
    ranked = lambda s: F.struct((-s["sure"]).alias("doubt"), (s["start"] - s["end"]).alias("shortness"), s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))

    def take(taken: Column, s: Column) -> Column:
        return F.when(F.exists(taken, lambda b: overlaps(s, b)), taken).otherwise(F.concat(taken, F.array(s)))

    out = docs.withColumn("_strict", strict_spans(value)).withColumn("_wide", wide_spans(value))
    out = out.withColumn("_wide", F.filter("_wide", lambda s: ~F.exists("_strict", lambda b: overlaps(s, b))))
    out = out.withColumn("_wide", F.transform("_wide", judge)).withColumn("_wide", F.filter(F.transform("_wide", margin), lambda s: s["sure"] >= 0))
    out = out.withColumn("_wide", F.array_sort(F.transform("_wide", ranked)))
    out = out.withColumn("_wide", F.aggregate("_wide", F.filter("_wide", lambda s: F.lit(False)), take))
    strict, wide = F.transform("_strict", plain), F.transform("_wide", plain)
    return out.withColumn("pii", F.struct(F.array_sort(strict).alias("strict"), F.array_sort(F.concat(strict, wide)).alias("all"))).drop("_strict", "_wide")


def as_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of ``pii.all`` replaced by its kind in angle brackets, without ``pii``.

    Where spans overlap, the later one only hides what the earlier one left.
    """
    value = F.col(text)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def hide(done: Column, s: Column) -> Column:
        gap = F.substring(value, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        name = F.concat(F.lit("<"), F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), F.lit(">"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], gap, name).alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(value, done["at"] + 1, F.lit(1 << 30)))
    return docs.withColumn(text, F.when(F.size("pii.all") > 0, F.aggregate("pii.all", start, hide, rest)).otherwise(value)).drop("pii")
