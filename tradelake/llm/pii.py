"""Personal data in texts: fixed formats, and identifiers found by their context.

Mail addresses, IP addresses, card and phone numbers are found by format. They
seed a search for identifiers that fit no format: every mention that holds a
digit, an @ or a written-out "(at)" is an instance, the two words before it a
pattern, where an earlier mention counts as a word. A pattern is trusted as
far as its instances are, an instance as far as its patterns, and both are scored
in turn over the whole corpus. Mentions that trusted patterns introduce are added.

Only built-in functions work on the texts; the graph holds hashes, no texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import stored, whole_text

LOCAL = "[A-Za-z0-9._%+-]"
# Runs are matched possessively and only from where one starts, so no text takes quadratic time.
FORMATS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(FORMATS)
WRITTEN_ADDRESS = r"[^\s(\[]++\x20?[(\[](?i:at)[)\]]\x20?\S++(?:\x20[(\[](?i:dot)[)\]]\x20\S++)*+"
# Numbers may go on after a space, but not after a comma or into a mail address.
NUMBER = r"[^\s0-9]*+[0-9]\S*+(?:(?<![,;])\x20(?![^\s@]*+@)[^\s0-9]?[0-9]\S*+)*+"
MENTION = rf"(?<!\S)(?:{WRITTEN_ADDRESS}|[^\s@]*+@\S++|{NUMBER})"
EARLIER = "0"  # stands for a mention in a context; no other word there holds a digit
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
SPAN = "array<struct<start:int,end:int,value:string,before:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return digits.between(14, 19) & F.call_function("luhn_check", F.regexp_replace(value, "[ -]", ""))
    return digits.between(10, 15) if kind == "phone" else F.lit(True)


def _running_sums(numbers: Column, block: int = 512) -> Column:
    """Each number added to all before it. Blocks keep the work in proportion to long arrays."""

    def summed(values: Column) -> Column:
        start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("out"))

        def add(done: Column, value: Column) -> Column:
            total = done["sum"] + value
            return F.struct(total.alias("sum"), F.concat(done["out"], F.array(total)).alias("out"))

        return F.aggregate(values, start, add, lambda done: done["out"])

    firsts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(block))
    blocks = F.transform(firsts, lambda first: summed(F.slice(numbers, first, block)))
    ends = summed(F.transform(blocks, lambda b: F.coalesce(F.try_element_at(b, F.lit(-1)), F.lit(0))))
    earlier = F.zip_with(blocks, F.concat(F.array(F.lit(0)), ends), lambda b, before: F.struct(b.alias("b"), before.alias("before")))
    return F.flatten(F.transform(F.filter(earlier, lambda x: x["b"].isNotNull()), lambda x: F.transform(x["b"], lambda n: n + x["before"])))


def _located(rows: DataFrame, text: str, name: str, pattern: str) -> DataFrame:
    """Adds ``name``: start, end (exclusive, in code points), value and preceding gap of every match in ``_matches``."""
    gaps = F.slice(F.split(F.col(text), pattern, -1), 1, F.size("_matches"))
    steps = F.zip_with("_matches", gaps, lambda m, g: F.struct(m.alias("value"), g.alias("before")))
    rows = rows.withColumn("_steps", steps)
    ends = _running_sums(F.transform("_steps", lambda s: F.length(s["before"]) + F.length(s["value"])))
    span = F.zip_with(
        F.col("_ends"), F.col("_steps"),
        lambda end, s: F.struct((end - F.length(s["value"])).alias("start"), end.alias("end"), s["value"].alias("value"), s["before"].alias("before")),
    )
    return rows.withColumn("_ends", ends).withColumn(name, span).drop("_ends", "_steps")


def _with_matches(rows: DataFrame, text: str, name: str, pattern: str) -> DataFrame:
    found = rows.withColumn("_matches", F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0)))
    return _located(found, text, name, pattern).drop("_matches")


def _spans(rows: DataFrame, text: str) -> DataFrame:
    """Adds ``base``, the valid spans by format, and ``mentions`` with their context and the kinds they hold."""
    for kind in KINDS:
        rows = _with_matches(rows, text, f"_{kind}", FORMATS[kind])
    each = [
        F.transform(
            F.filter(f"_{kind}", lambda s: _valid(kind, s["value"])),
            lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("kind"), s["end"].alias("end")),
        )
        for place, kind in enumerate(KINDS)
    ]
    rows = _with_matches(rows.withColumn("base", F.array_sort(F.concat(*each))), text, "_mentions", MENTION)

    def context(m: Column, i: Column) -> Column:
        earlier = F.concat(F.when(i > 1, EARLIER).otherwise(""), F.get("_mentions", i - 1)["before"], F.lit(EARLIER))
        words = F.concat(F.when(i > 0, earlier).otherwise(""), m["before"])
        return F.lower(F.regexp_extract(words, r"(?<!\S)((?:\S++\s++)?\S++)\s++$", 1))

    def mention(m: Column, i: Column) -> Column:
        lead = F.length(F.regexp_extract(m["value"], r"^[^\p{L}\p{N}+]*", 0))
        tail = F.length(F.regexp_extract(m["value"], r"[^\p{L}\p{N}]*$", 0))
        inside = F.filter("base", lambda b: (b["start"] < m["end"]) & (b["end"] > m["start"]))
        return F.struct(
            (m["start"] + lead).alias("start"), (m["end"] - tail).alias("end"),
            F.xxhash64(F.regexp_replace(m["value"], r"[^\p{L}\p{N}]+", "")).alias("instance"),
            F.when(context(m, i) != "", F.xxhash64(context(m, i))).alias("pattern"),
            F.array_distinct(F.transform(inside, lambda b: b["kind"])).alias("kinds"),
        )

    return rows.withColumn("mentions", F.transform("_mentions", mention))


def trusted_patterns(mentions: DataFrame, min_seeds: int, trust: float) -> DataFrame:
    """``pattern`` and ``kind`` of the contexts that introduce one kind of identifier.

    A pattern's score for a kind is the mean over its distinct instances of
    their scores. Seeds score 1 for their own kind for ever; other instances
    take the score of their best trusted pattern. Trusted are patterns with a
    score of ``trust`` or more and ``min_seeds`` distinct instances that score
    as much: at first only seeds, later also those found by other patterns. A
    trusted pattern stays so; the search ends when a round finds no further one.
    """
    kind = F.when(F.size("kinds") == 1, F.get("kinds", F.lit(0)))
    edges = stored(
        mentions.where("pattern IS NOT NULL")
        .groupBy("pattern", "instance")
        .agg(F.max(kind).alias("seed"), F.max(F.size("kinds")).alias("n_kinds")),
        "mention-graph",
    )
    trusted = None
    while True:
        if trusted is None:
            reached = edges.select("instance", F.lit(None).cast("struct<by_score:double,by_kind:int>").alias("by")).limit(0)
        else:
            reached = edges.join(trusted, "pattern").groupBy("instance").agg(F.max(F.struct("by_score", "by_kind")).alias("by"))
        scored = edges.join(reached, "instance", "left").select(
            "pattern", F.coalesce("seed", "by.by_kind").alias("kind"),
            F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.coalesce("by.by_score", F.lit(0.0))).alias("score"),
        )
        sums = scored.groupBy("pattern").agg(
            F.count(F.lit(1)).alias("n"),
            *(F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(f"s{k}") for k in range(len(KINDS))),
            *(F.count_if((F.col("kind") == k) & (F.col("score") >= trust)).alias(f"n{k}") for k in range(len(KINDS))),
        )
        best = F.greatest(*(
            F.struct((F.col(f"s{k}") / F.col("n")).alias("score"), F.col(f"n{k}").alias("sure"), F.lit(k).alias("kind"))
            for k in range(len(KINDS))
        ))
        further = sums.select("pattern", best.alias("best")).where((F.col("best.score") >= trust) & (F.col("best.sure") >= min_seeds)).select(
            "pattern", F.col("best.kind").alias("by_kind"), F.col("best.score").alias("by_score")
        )
        further = stored(further if trusted is None else further.join(trusted, "pattern", "left_anti"), "trusted-patterns")
        if trusted is not None and further.isEmpty():
            return trusted.select("pattern", F.col("by_kind").alias("kind"))
        trusted = further if trusted is None else trusted.union(further)


def find_personal_data(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_seeds: int = 5, trust: float = 0.8
) -> DataFrame:
    """``doc_id``, ``base`` and ``added`` of every row: arrays of (start, kind, end) in order.

    ``kind`` is a place in ``KINDS``; positions count code points, ends are
    exclusive. ``added`` holds identifiers of no fixed format that trusted
    contexts introduce; they never overlap ``base``. NULL and empty texts have no
    spans. Rows repeating an id stay apart unless their texts are equal too. An
    empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("_id"), whole_text(text).alias("_text"))
    found = stored(
        _spans(rows, "_text").select("_id", F.xxhash64("_text").alias("_hash"), "base", "mentions"), "personal-data"
    )
    mentions = found.select("_id", "_hash", F.inline("mentions"))
    patterns = trusted_patterns(mentions, min_seeds, trust)
    added = (
        mentions.where((F.size("kinds") == 0) & (F.col("start") < F.col("end")))
        .join(patterns, "pattern")
        .groupBy(F.col("_id").alias("_a"), F.col("_hash").alias("_b"))
        .agg(F.sort_array(F.collect_set(F.struct("start", "kind", "end"))).alias("added"))
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    same = F.col("_id").eqNullSafe(F.col("_a")) & (F.col("_hash") == F.col("_b"))
    return found.join(added, same, "left").select(F.col("_id").alias(doc_id), "base", F.coalesce("added", none).alias("added"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
