"""Secrets in texts: known forms, and long strings that pass as random.

A string of letters and digits is taken for a value in the narrowest encoding
that its characters allow.  If it is a key, its symbols are uniform and
independent.  Four statistics measure how far they are from that: chi-squared
uniformity over vowels, consonants of either case and the other symbols; how
often neighbours differ in case; and serial correlation at distances one and
two.  Names and paths stray in one direction: more vowels, fewer capitals and
digits and fewer changes of case than a key has.  So these are also added up
on their own.  Strings that either test finds too unlike a key are left out.
Where the rest of an encoding and length still can't be mostly keys, judging
by how few look thoroughly random, the limits are stricter.

A key often follows a name or a path without a break.  So the parts of each
string between its separators are tested as well, each in its own encoding.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.tables import materialize, text_version

#: Each kind: pattern, the group whose length counts, the least length.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "random": (r"[A-Za-z0-9+/_=-]{20,}", 0, 20),
}
#: Parts of a ``random`` string, by the separators that end them: ``=``, and with it ``/``, ``_``
#: and ``-``, or all.  Keys may hold some of these themselves.  Padding at the end belongs to a part.
PARTS = {
    "value": (r"[A-Za-z0-9+/_-]{18,}(=+$)?", 0, 20),
    "path": (r"[A-Za-z0-9+_-]{18,}(=+$)?", 0, 20),
    "name": (r"[A-Za-z0-9+/]{18,}(=+$)?", 0, 20),
    "word": (r"[A-Za-z0-9+]{18,}(=+$)?", 0, 20),
}
#: Encodings by what their strings look like, narrowest first, and their alphabets in order.
ENCODINGS = {
    r"^([0-9a-f]+|[0-9A-F]+)$": "0123456789abcdef",
    r"^[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    r"^[A-Za-z]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    r"": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
VOWELS = "AEIOUaeiou"
#: The share of keys that each of the two tests may take for ordinary text.
LOST_SHARE = 0.01
#: The share of ordinary strings among the reported ones above which a limit is doubled.
FALSE_SHARE = 0.1
MASK = "[secret]"


def _sort_of(symbol: str) -> str:
    return "d" if not symbol.isalpha() else "u" if symbol.isupper() else "l"


def _by_alphabet(value: Callable[[dict[str, float]], float], sort: Callable[[str], str]) -> str:
    """SQL for a number that depends on how the sorts of symbols share each alphabet."""
    cases = []
    for alphabet in ENCODINGS.values():
        shares = {k: n / len(alphabet) for k, n in Counter(map(sort, alphabet)).items()}
        cases.append(f"WHEN {len(alphabet)} THEN {value(shares)}D")
    return f"(CASE symbols {' '.join(cases)} END)"


def _matches(kinds: dict[str, tuple]) -> list[Column]:
    """For each kind, all its matches in ``text``."""
    return [_matches_of(pattern, group).alias(name) for name, (pattern, group, _) in kinds.items()]


def _matches_of(pattern: str, group: int) -> Column:
    """The characters before each match, the match, what counts of it."""
    gaps = F.transform(F.split("text", pattern, -1), lambda gap: F.length(gap))
    found = F.arrays_zip(gaps.alias("gap"),
                         F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("value"))
    found = found.cast("array<struct<gap: int, match: string, value: string>>")
    return F.when(F.col("text").rlike(pattern), F.filter(found, lambda m: m["match"].isNotNull()))


def located_matches(docs: DataFrame, kinds: dict[str, tuple]) -> DataFrame:
    """Matches of every kind that are long enough: row, kind, start, end, value."""
    found = F.array(*(F.struct(F.lit(i).alias("kind"), F.col(name).alias("found"))
                      for i, name in enumerate(kinds)))
    least = F.element_at(F.array(*(F.lit(least) for _, _, least in kinds.values())),
                         F.col("kind") + 1)
    order = Window.partitionBy("row", "kind").orderBy("n")
    size = F.length("match")
    return (
        docs.select("row", F.inline(found))
        .select("row", "kind", F.posexplode("found").alias("n", "m")).select("row", "kind", "n", "m.*")
        .withColumn("end", F.sum(F.col("gap") + size).over(order))
        .where(F.length("value") >= least)
        .select("row", "kind", (F.col("end") - size).alias("start"), "end", "value"))


def candidate_strings(runs: DataFrame) -> DataFrame:
    """The ``random`` matches and their parts, each once.

    Strings without a letter are numbers or rules, not keys.
    """
    whole = runs.select(F.struct("row", "kind", "start").alias("row"), F.col("value").alias("text"))
    parts = located_matches(whole.select("row", *_matches(PARTS)), PARTS).select(
        "row.row", "row.kind", (F.col("row.start") + F.col("start")).alias("start"),
        (F.col("row.start") + F.col("end")).alias("end"), "value")
    # The statistics need three symbols besides the padding.
    return (runs.unionByName(parts).distinct()
            .where(F.col("value").rlike("[A-Za-z]")
                   & (F.length(F.rtrim("value", F.lit("="))) > 2)))


def randomness(strings: DataFrame) -> DataFrame:
    """Add ``symbols`` (alphabet size), ``n`` and ``p``: how likely random symbols stray as far."""
    alphabet = F.coalesce(*(F.when(F.col("key").rlike(form), F.lit(symbols))
                            for form, symbols in ENCODINGS.items()))
    product = "aggregate(zip_with(slice(v, 1, n - {0}), slice(v, {0} + 1, n - {0}), " \
              "(a, b) -> (a - middle) * (b - middle)), 0D, (a, b) -> a + b)"
    strings = (
        strings.withColumn("key", F.translate(F.rtrim("value", F.lit("=")), "-_=", "+/"))
        .withColumn("alphabet", alphabet)
        .withColumn("key", F.when(F.length("alphabet") == 16, F.lower("key")).otherwise(F.col("key")))
        .withColumn("symbols", F.length("alphabet")).withColumn("n", F.length("key")))
    every = ENCODINGS[""]

    def sorts(sort: Callable[[str], str]) -> str:
        return f"translate(key, '{every}', '{''.join(map(sort, every))}')"

    def sound(symbol: str) -> str:
        return "v" if symbol in VOWELS else _sort_of(symbol)

    def strays(kind: str) -> str:
        expected = _by_alphabet(lambda shares: shares.get(kind, 0), sound)
        seen = f"(n - length(replace(sounds, '{kind}', '')))"
        return f"coalesce(pow({seen} - n * {expected}, 2) / nullif(n * {expected}, 0), 0)"

    def excess(sorted_symbols: str, kind: str, sort: Callable[[str], str]) -> str:
        share = _by_alphabet(lambda shares: shares.get(kind, 0), sort)
        seen = f"(n - length(replace({sorted_symbols}, '{kind}', '')))"
        return f"coalesce(({seen} - n * {share}) / nullif(sqrt(n * {share} * (1 - {share})), 0), 0)"

    # Alphabets of one case say nothing by their capitals or by changes of case.
    both_cases = _by_alphabet(lambda shares: float("u" in shares and "l" in shares), _sort_of)
    directions = _by_alphabet(
        lambda shares: 1 + 2 * ("u" in shares and "l" in shares) + ("d" in shares), _sort_of)
    same = _by_alphabet(lambda shares: sum(p ** 2 for p in shares.values()), _sort_of)
    thrice = _by_alphabet(lambda shares: sum(p ** 3 for p in shares.values()), _sort_of)
    steps = {
        "sounds": sorts(sound),
        "uniform": " + ".join(map(strays, "vuld")),
        "cases": sorts(_sort_of),
        "changes": r"length(regexp_replace(cases, '(.)\\1+', '$1')) - 1",
        "runs": f"(changes - (n - 1) * (1 - {same})) / sqrt((n - 1) * {same} * (1 - {same}) "
                f"+ 2 * (n - 2) * ({thrice} - {same} * {same}))",
        "v": "transform(split(key, ''), c -> double(instr(alphabet, c) - 1))",
        "middle": "(symbols - 1) / 2D",
        "spread": "(double(symbols) * symbols - 1) / 12",
        "serial": f"{product.format(1)} / spread / sqrt(n - 1)",
        "second": f"{product.format(2)} / spread / sqrt(n - 2)",
        "distance": "uniform + runs * runs + serial * serial + second * second",
        # Towards ordinary text, in standard deviations; hexadecimal digits have nothing of the kind.
        "likeness": f"CASE WHEN symbols = 16 THEN 0D ELSE ({excess('sounds', 'v', sound)} "
                    f"- {excess('cases', 'd', _sort_of)} "
                    f"- if({both_cases} > 0, {excess('cases', 'u', _sort_of)} + runs, 0D)) / sqrt({directions}) END",
        # The tail of the chi-squared distribution with six degrees of freedom.
        "p": "exp(-distance / 2) * (1 + distance / 2 + distance * distance / 8)",
    }
    for name, step in steps.items():
        strings = strings.withColumn(name, F.expr(step))
    return strings.select("row", "kind", "start", "end", "symbols", "n", "p", "likeness")


def random_strings(matches: DataFrame, lost_share: float) -> DataFrame:
    """Of the candidate strings, those that the tests cannot tell from random symbols.

    Each test loses a key in ``lost_share`` of cases, or twice that among
    strings of an encoding and length of which more than ``FALSE_SHARE`` seem to
    be ordinary: half of all keys have ``p`` above one half, but hardly any name.
    """
    def passes(share: float) -> Column:
        return (F.col("p") >= share) & (F.col("likeness") <= NormalDist().inv_cdf(1 - share))

    tested = randomness(matches).withColumn("length_class", F.floor(F.log2("n")))
    peers = ["symbols", "length_class"]
    likely = 2 * F.count_if(passes(lost_share) & (F.col("p") >= 0.5))
    reported = F.count_if(passes(lost_share))
    limits = tested.groupBy(*peers).agg((reported - likely > FALSE_SHARE * reported).alias("strict"))
    # One row for each encoding and power of two of the length.
    return (tested.join(F.broadcast(limits), peers)
            .where(passes(lost_share) & (~F.col("strict") | passes(2 * lost_share)))
            .select("row", "kind", "start", "end"))


def _spans(docs: DataFrame, lost_share: float) -> DataFrame:
    """doc_id, version and the spans of each document, NULL where there are none."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    scanned = materialize(rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", text_version().alias("version"),
        *_matches(KINDS)))
    matches = materialize(located_matches(scanned, KINDS))
    is_random = F.col("kind") == list(KINDS).index("random")
    candidates = materialize(candidate_strings(matches.where(is_random)))
    every = (matches.where(~is_random).drop("value")
             .unionByName(random_strings(candidates, lost_share)))
    before = (Window.partitionBy("row").orderBy("start", "kind", F.desc("end"))
              .rowsBetween(Window.unboundedPreceding, -1))
    span = F.struct("start", "kind", "end", "covered")
    found = (
        every.withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0)))
        .where(~is_random | (F.col("end") > F.col("covered")))
        .groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans")))
    return scanned.select("row", "doc_id", "version").join(found, "row", "left").drop("row")


def _named(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.transform(F.coalesce(spans, F.array().cast("array<struct<start: bigint, kind: int, "
                                                        "end: bigint, covered: bigint>>")),
                       lambda s: F.struct(F.get(names, s["kind"]).alias("kind"),
                                          s["start"].alias("start"), s["end"].alias("end")))


def find_secrets(docs: DataFrame, lost_share: float = LOST_SHARE) -> DataFrame:
    """The secrets of each document: doc_id, spans (kind, start, end in characters).

    Kinds are ``assign`` (a value given to a password, secret, token or API
    key), ``access`` (access key ids), ``hex`` (32 or more hexadecimal digits)
    and ``random`` (other strings that look random, or the parts of them that
    do, outside of the spans before them).  Spans are ordered by start.  A NULL text counts as empty;
    repeated rows each give a row; other columns are ignored.
    """
    return _spans(docs, lost_share).select("doc_id", _named(F.col("spans")).alias("spans"))


def mask_secrets(docs: DataFrame, lost_share: float = LOST_SHARE) -> DataFrame:
    """The same documents with every secret in ``text`` replaced by a mask."""
    names = docs.columns
    found = (_spans(docs, lost_share).where("spans IS NOT NULL")
             .dropDuplicates(["doc_id", "version"])
             .select(F.col("doc_id").alias("of"), "version", "spans"))
    rows = docs.select(F.struct(*(n for n in names if n != "text")).alias("other"), "doc_id", "text",
                       text_version().alias("seen"))
    masked = F.expr(f"""concat(
        array_join(transform(spans, s -> if(s.start >= s.covered,
            substring(text, int(s.covered + 1), int(s.start - s.covered)) || '{MASK}', '')), ''),
        substring(text, int(array_max(transform(spans, s -> s.end)) + 1)))""")
    return (
        rows.join(found, F.col("doc_id").eqNullSafe(F.col("of"))
                  & (F.col("seen") == F.col("version")), "left")
        .select(*(F.coalesce(masked, "text").alias("text") if n == "text" else F.col(f"other.{n}")
                  for n in names)))
