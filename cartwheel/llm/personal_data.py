"""Personal data in texts: exact patterns, and identifiers found by the words around them.

E-mail addresses, IP addresses, card and phone numbers have forms of their own.
Account or customer numbers do not; what gives them away is a label in front
("account no: 8841-AC") or the plain words before or after ("call me on 8841-AC").
The entities found by form are the seeds: their labels and neighbouring words
become patterns, patterns and the identifiers beside them form a graph, and
confidence passes along it for a few rounds. Patterns that mostly stand beside
trusted identifiers then reveal those of no known form. All of it is DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import carried, written

WORD = r"A-Za-z0-9._%+-"
#: Form of each kind. The look-behinds keep a search from starting inside a run that it has already refused.
FORMS = {
    "email": rf"(?:(?<![{WORD}])|\G)[{WORD}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*FORMS, "identifier"]
#: Something that may be an identifier: a word of six characters or more with three digits in it.
CANDIDATE = r"(?<![\w-])(?=(?:[\w-]*?[0-9]){3})[\w-]{6,}+"
#: A label: one or two words, then a colon, an equals sign or a number sign, and perhaps a quote.
LABEL = r"(?<![\p{L}.])((?:[\p{L}.]++\x20)?[\p{L}.]++\x20?[:=#]++\x20?[\"']?)\z"
#: One or two plain words right before, and right after. The space at the end or the start tells them apart.
WORDS_BEFORE = r"((?:(?<![\p{L}\p{N}])\p{L}+\x20)?(?<![\p{L}\p{N}])\p{L}+\x20)\z"
WORDS_AFTER = r"\A(\x20\p{L}+(?![\p{L}\p{N}])(?:\x20\p{L}+(?![\p{L}\p{N}]))?)"
SPAN = "struct<start: int, kind: int, end: int>"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits end in their own check digit: every second one from the right counts double."""
    def part(i: Column) -> Column:
        digit = F.substring(number, F.length(number) - i, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(i % 2 == 0, digit).otherwise(F.when(double > 9, double - 9).otherwise(double))

    places = F.sequence(F.lit(0), F.length(number) - 1)
    return F.aggregate(F.transform(places, part), F.lit(0), lambda a, b: a + b) % 10 == 0


VALID = {
    "email": lambda hit: F.lit(True),
    "ip": lambda hit: F.forall(F.split(hit, r"\."), lambda x: F.regexp_replace(x, "^0+", "").rlike(
        r"\A(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z")),
    "card": lambda hit: passes_luhn(digits(hit)),
    "phone": lambda hit: F.length(digits(hit)).between(9, 15),
}


def valid(found: Column, kind: str) -> Column:
    return F.filter(found, lambda x: VALID[kind](x["hit"]))


def of_kind(found: Column, kind: int) -> Column:
    return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"),
                                                 x["end"].alias("end")))


def given(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine, start: Column) -> Column:
    """``start`` combined with the first, the first two, ... of the whole numbers in ``values``; not with NULL ones.

    An array can only grow by being copied, so the results grow in blocks of 256, and
    the time stays nearly in proportion to their number.
    """
    none = F.coalesce(F.lit(None).cast("array<int>"), F.array().cast("array<int>"))
    add = lambda state, x: F.coalesce(combine(state, x), state)

    def grown(part: Column, first: Column) -> Column:
        step = lambda state, x: given(add(state["last"], x), lambda new: F.struct(
            new.alias("last"), F.concat(state["all"], F.array(new)).alias("all")))
        return F.aggregate(part, F.struct(first.alias("last"), none.alias("all")), step)["all"]

    def of_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, start, add))
        return F.flatten(F.zip_with(blocks, F.slice(F.concat(F.array(start), grown(totals, start)), F.lit(1), F.size(blocks)),
                                    grown))

    firsts = lambda whole: F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(256))
    return given(values, lambda whole: given(F.transform(firsts(whole), lambda k: F.slice(whole, k, F.lit(256))), of_blocks))


def located(text: Column, form: str, hits: Column) -> Column:
    """start, end and hit of every match, in code points, and the last words before and the first after it.

    Splitting at the same form gives the stretches between the matches, whose lengths add up to the places.
    """
    kind = "array<struct<start: int, end: int, hit: string, before: string, after: string>>"

    def places(between: Column) -> Column:
        gaps = F.slice(between, F.lit(1), F.size(hits))
        ends = running(F.zip_with(gaps, hits, lambda gap, hit: F.length(gap) + F.length(hit)), lambda a, b: a + b, F.lit(0))
        return F.transform(F.arrays_zip(ends.alias("end"), hits.alias("hit"), gaps.alias("gap"),
                                        F.slice(between, F.lit(2), F.size(hits)).alias("after")), lambda x: F.struct(
            (x["end"] - F.length(x["hit"])).alias("start"), x["end"].alias("end"), x["hit"].alias("hit"),
            F.substring_index(x["gap"], " ", -5).alias("before"), F.substring_index(x["after"], " ", 3).alias("after")))

    return F.when(F.size(hits) > 0, given(F.split(text, form, -1), places).cast(kind)).otherwise(F.array().cast(kind))


def apart(hits: Column, known: Column) -> Column:
    """The ``hits`` that overlap none of ``known``.

    In the order of their starts, a hit is compared with the furthest end of known
    ones before it and with the nearest start of one behind it.
    """
    mark = lambda rows, is_known: F.transform(rows, lambda x: F.struct(
        x["start"].alias("start"), F.lit(is_known).alias("known"), x["end"].alias("end"), x.alias("row")))
    far = F.lit(2**31 - 1)

    def free(rows: Column) -> Column:
        ends = running(F.transform(rows, lambda x: F.when(x["known"], x["end"])), F.greatest, F.lit(0))
        starts = F.reverse(running(F.reverse(F.transform(rows, lambda x: F.when(x["known"], x["start"]))), F.least, far))
        left = F.filter(F.arrays_zip(rows.alias("x"), ends.alias("ended"), starts.alias("next")), lambda y: ~y["x"]["known"]
                        & (y["ended"] <= y["x"]["start"]) & (y["next"] >= y["x"]["end"]))
        return F.transform(left, lambda y: y["x"]["row"])

    return F.when((F.size(known) > 0) & (F.size(hits) > 0),
                  given(F.array_sort(F.concat(mark(hits, False), mark(known, True))), free)).otherwise(hits)


def score_labels(edges: DataFrame, rounds: int, caution: float) -> DataFrame:
    """Confidence of every label, from a graph of (label, hit, seed) rows without repeats.

    A label is worth the mean confidence of what stands beside it, with
    ``caution`` imagined worthless ones added; a hit is worth its best label,
    and a seed 1.
    """
    trusted = edges.withColumn("worth", F.col("seed").cast("double"))
    for step in range(rounds):
        labels = trusted.groupBy("label").agg(
            (F.sum("worth") / (F.count(F.lit(1)) + caution)).alias("confidence"), F.sum("seed").alias("seeds"))
        if step == rounds - 1:
            return labels
        hits = edges.join(labels, "label").groupBy("hit").agg(F.max("confidence").alias("best"))
        trusted = edges.join(hits, "hit").withColumn("worth", F.greatest(F.col("seed").cast("double"), "best"))
    return trusted


def find_personal_data(documents: DataFrame, text: str = "text", keep: list[str] | None = None, rounds: int = 3,
                       confidence: float = 0.5, seeds: int = 3, caution: float = 1.0) -> DataFrame:
    """The ``keep`` columns of every row (all by default) with ``base_spans`` and ``spans``.

    Both are arrays of (start, kind, end), sorted, in code points with the end
    exclusive; ``kind`` is a place in ``KINDS``. ``base_spans`` has the four
    kinds of fixed form; ``spans`` adds identifiers beside a label, or beside
    words, that reached ``confidence`` and at least ``seeds`` different seeds. NULL and
    empty texts have none. Input columns of these two names are replaced.
    """
    keep = [c for c in (documents.columns if keep is None else keep) if c not in ("base_spans", "spans")]
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(carried(keep), whole.alias("_text"), *[
        F.regexp_extract_all(whole, F.lit(form), F.lit(0)).alias(f"_{kind}") for kind, form in FORMS.items()],
        F.regexp_extract_all(whole, F.lit(CANDIDATE), F.lit(0)).alias("_other"))
    rows = rows.select("_kept", *[
        valid(located(F.col("_text"), form, F.col(f"_{kind}")), kind).alias(f"_{kind}") for kind, form in FORMS.items()],
        located(F.col("_text"), CANDIDATE, F.col("_other")).alias("_other"))

    base = F.array_sort(F.concat(*[of_kind(F.col(f"_{kind}"), k) for k, kind in enumerate(FORMS)]))
    beside = lambda hits, seed, side, form: F.filter(F.transform(hits, lambda x: F.struct(
        F.lower(F.regexp_extract(x[side], form, 1)).alias("label"), x["hit"].alias("hit"),
        F.lit(seed).alias("seed"), x["start"].alias("start"), x["end"].alias("end"))), lambda x: x["label"] != "")
    labelled = lambda hits, seed: F.concat(*[beside(hits, seed, side, form) for side, form in (
        ("before", LABEL), ("before", WORDS_BEFORE), ("after", WORDS_AFTER))])
    # In steps, so that each array is worked out once.
    rows = rows.select("_kept", base.alias("base_spans"), F.concat(*[F.col(f"_{kind}") for kind in FORMS]).alias("_known"), "_other")
    rows = rows.withColumn("_other", apart(F.col("_other"), F.col("_known")))
    rows = written(rows.select("_kept", "base_spans", F.concat(
        labelled(F.col("_known"), 1), labelled(F.col("_other"), 0)).alias("_labelled"),
        F.monotonically_increasing_id().alias("_row")), "personal-data")

    some = rows.where(F.size("_labelled") > 0)
    found = some.select("_row", F.explode("_labelled").alias("_l")).select("_row", "_l.*")
    edges = found.groupBy("label", "hit").agg(F.max("seed").alias("seed"))
    labels = score_labels(edges, rounds, caution).where((F.col("confidence") >= confidence) & (F.col("seeds") >= seeds))
    new = F.struct("start", F.lit(len(FORMS)).alias("kind"), "end")
    more = found.where("seed = 0").join(labels.select("label"), "label").groupBy("_row").agg(
        F.collect_set(new).alias("_new"))
    joined = some.join(more, "_row", "left").select("_kept.*", "base_spans", F.array_sort(F.concat(
        "base_spans", F.coalesce("_new", F.array().cast(f"array<{SPAN}>")))).alias("spans"))
    return rows.where(F.size("_labelled") == 0).select(
        "_kept.*", "base_spans", F.col("base_spans").alias("spans")).unionAll(joined)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each stretch of spans replaced by its first kind in brackets; overlapping spans are one stretch."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS], F.lit(""))
    size = 4096

    def cut(blocks: Column, start: Column, end: Column) -> Column:
        """A stretch of the text, read from its own blocks only."""
        first = F.floor(start / size).cast("int")
        near = F.slice(blocks, first + 1, F.floor(end / size).cast("int") - first + 1)
        return F.substring(F.array_join(near, ""), start % size + 1, end - start)

    def clean(blocks: Column) -> Column:
        ends = running(F.transform(spans, lambda x: x["end"]), F.greatest, F.lit(0))
        pairs = F.zip_with(spans, F.concat(F.array(F.lit(0)), ends), lambda x, at: F.struct(
            at.alias("at"), F.coalesce(x["start"], F.length(text)).alias("start"), F.coalesce(x["kind"], F.lit(len(KINDS))).alias("kind")))
        parts = F.transform(F.filter(pairs, lambda x: x["start"] >= x["at"]), lambda x: F.concat(
            cut(blocks, x["at"], x["start"]), F.element_at(names, x["kind"] + 1)))
        return F.array_join(parts, "")

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}+"), F.lit(0))
    return F.when(F.size(spans) > 0, given(blocks, clean)).otherwise(text)
