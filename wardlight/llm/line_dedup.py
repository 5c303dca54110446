"""Remove exact and near duplicates of earlier lines across the corpus, using only Spark expressions.

This is an exact set-similarity join with prefix, positional and length filters (Xiao et al., WWW 2008) and a bitmap
filter (Sandes et al., 2020). In a large corpus even rare words occur in thousands of lines, so lines are indexed by
*pairs* of prefix words (Wang et al., SIGMOD 2016): words are hashed into ``g`` groups, so by the pigeonhole principle
two of the ``g + 1`` rarest words that two lines share fall in the same group.

A line only needs *one* earlier match, so the pairs within a large cluster of near-duplicates are never enumerated:

1. Deduplicate identical lines, keeping the first. Its distinct words are sorted by frequency, and the rarest form
   its prefix.
2. Build join keys from the prefix words, and use a semi-join to keep the few postings for which another line with
   the same key passes all filters.
3. Verify those candidates against the first line with the same key, which resolves clusters of near-duplicates.
4. Verify the remaining unmatched candidates against every earlier line that passes the filters.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    floor,
    getbit,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    ltrim,
    pmod,
    posexplode,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wardlight.llm.corpus import deduplicate_documents
from wardlight.llm.runtime import (
    Store,
    pack_small_files,
    override_shuffle_partitions,
    steps,
    disable_dictionary_encoding,
)
from wardlight.operators.dedup import keep_first
from wardlight.operators.shape import union_by_name
from wardlight.operators.skew import (
    estimate_size_bytes,
    lookup,
    bloom_prefilter,
    get_shuffle_partitions,
)
from wardlight.workspace import materialize_as_table

_LINE_KEY = ["doc_id", "line_no"]
_OTHER_LINE_KEY = ["other_doc_id", "other_line_no"]
_NON_SPACE_WHITESPACE = "\t\v\f\r"
# Lines with more distinct words than this use a 256-bit bitmap instead of a 64-bit one.
_LONG_LINE_THRESHOLD = 70
_QUARTER_BITMAP_COLUMNS = ["quarter_1", "quarter_2", "quarter_3"]
_QUARTER_STARTS = [-(1 << 62), 0, 1 << 62]
# Line-level columns carried by every posting.
_SIGNATURE_COLUMNS = [*_LINE_KEY, "size", "bits", *_QUARTER_BITMAP_COLUMNS]
# Lines with at least this many distinct words use single-word keys, as pairing the prefix costs more than it saves.
_HUGE_LINE_THRESHOLD = 4096
# Number of candidate filtering passes. Each pass releases its shuffle files before the next one starts.
_NUM_PASSES = 3
# Bytes of line signatures per filtering task, which is about 250,000 postings.
_BYTES_PER_TASK = 2 << 20
# Expected number of lines sampled from a posting list of length ``lane_lines`` when estimating list lengths.
_SAMPLES_PER_LONG_LIST = 16


def remove_repeated_lines(
    docs: DataFrame,
    percent: int = 80,
    rarity_bits: int | None = None,
    lane_lines: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and ``n_removed`` for each of ``docs`` (doc_id, text).

    A line is removed if its word set has a Jaccard similarity of at least ``percent`` with any earlier line, ordered
    by ``doc_id`` and then by position, even if that line is also removed. Lines are split on line feeds, matching is
    case-sensitive, and blank lines are always kept. Exact duplicates are detected by a 128-bit hash, and all other
    matches are verified on their words.

    Word frequencies are counted in ``2 ** rarity_bits`` buckets, by default one per 8 KB of the corpus and at most a
    million. Skewed keys are salted into buckets (lanes) of about ``lane_lines`` lines. Both only affect performance.

    A null text stays null and has zero lines. Rows with a null id are returned unchanged and never cause a removal.
    Rows with the same id are deduplicated, keeping the text that sorts first.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be above 0 percent, and at most 100.")
    rarity_bits = rarity_bits or min(
        max((estimate_size_bytes(docs) >> 13).bit_length(), 12), 20
    )
    docs = deduplicate_documents(docs.select("doc_id", "text"))
    spark = docs.sparkSession
    with steps(spark) as store, disable_dictionary_encoding(spark), pack_small_files(
        spark
    ):
        signatures = store(
            _deduplicate_exact_lines(
                _explode_lines(docs), _build_token_ranker(docs, rarity_bits), percent
            )
        )
        candidates = _find_candidates(signatures, percent, lane_lines, store)
        kept_lines = materialize_as_table(
            _aggregate_kept_lines(
                signatures, _verify_candidates(candidates, docs, percent, store)
            )
        )

    remaining_lines = transform(
        coalesce("kept", array()), lambda line_no: col("lines")[line_no]
    )
    return (
        docs.join(kept_lines.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("lines", split("text", "\n"))
        .withColumn(
            "remaining",
            when(col("doc_id").isNull(), col("lines")).otherwise(remaining_lines),
        )
        .select(
            "doc_id",
            when(col("lines").isNotNull(), array_join("remaining", "\n")).alias("text"),
            zeroifnull(array_size("lines")).cast("long").alias("n_lines"),
            zeroifnull(array_size("lines") - array_size("remaining"))
            .cast("long")
            .alias("n_removed"),
        )
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    lines = posexplode(split("text", "\n")).alias("line_no", "line")
    return docs.filter(col("doc_id").isNotNull()).select("doc_id", lines)


def _split_on_spaces(line_col: str) -> Column:
    """Split a line into words, with empty strings between adjacent spaces. A regex split would be much slower."""
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")),
        _NON_SPACE_WHITESPACE,
        col(line_col),
    )
    # A contains check is several times faster than a replace that matches nothing.
    needs_normalizing = reduce(or_, map(col(line_col).contains, _NON_SPACE_WHITESPACE))
    return split(when(needs_normalizing, normalized).otherwise(col(line_col)), " ")


def _array_literal(values: Iterable[int]) -> Column:
    """Build an array literal through constant folding, as PySpark would otherwise send each element separately."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _build_token_ranker(
    docs: DataFrame, bucket_bits: int
) -> Callable[[Column], Column]:
    """Count word frequencies in hash buckets and return a function that maps a word hash to its token.

    A token is the log-scaled frequency of the word's bucket followed by 56 bits of its hash, so tokens sort from rare
    to common. Any ordering gives the same matches, so counting splits only on spaces and line feeds, which is much
    faster.
    """
    bucket_mask = (1 << bucket_bits) - 1
    lines = docs.select(explode(split("text", "\n")).alias("line"))
    words = lines.select(explode(split("line", " ")).alias("word"))
    counts = words.groupBy(
        xxhash64("word").bitwiseAND(bucket_mask).alias("bucket")
    ).count()
    log_freq = least(floor(3 * log2("count")), lit(127))
    chunks = counts.groupBy(shiftright("bucket", 8)).agg(
        collect_list(128 * col("bucket") + log_freq)
    )
    log_freq_by_bucket = dict(
        divmod(entry, 128) for _, entries in chunks.collect() for entry in entries
    )
    log_freq_table = _array_literal(
        log_freq_by_bucket.get(bucket, 0) for bucket in range(bucket_mask + 1)
    )

    def to_token(word_hash: Column) -> Column:
        word_log_freq = log_freq_table[word_hash.bitwiseAND(bucket_mask)]
        # Make the token non-nullable so that Spark sorts the array without boxing.
        return coalesce(
            shiftleft(word_log_freq, 56).bitwiseOR(shiftrightunsigned(word_hash, 8)),
            lit(0),
        )

    return to_token


def _size_classes(percent: int) -> list[tuple[int, int]]:
    """Return the minimum line size and number of token groups of each size class. A pair uses its larger line's class.

    The group count is less than the required overlap, and at most one more than the number of tokens a match may
    lack. It doubles with each class, so two tokens in the same group also share a group in every earlier class.
    Lines of ``_HUGE_LINE_THRESHOLD`` tokens or more have no groups.
    """
    classes = [(1, 1)]
    for size in range(2, _HUGE_LINE_THRESHOLD):
        max_missing = size * (100 - percent) // 100
        num_groups = 2 * classes[-1][1]
        if num_groups < size - max_missing and num_groups <= max_missing + 1:
            classes.append((size, num_groups))
    return [*classes, (_HUGE_LINE_THRESHOLD, 0)]


def _group_count(size: Column, percent: int) -> Column:
    (min_size, num_groups), *smaller_classes = reversed(_size_classes(percent))
    return reduce(
        lambda acc, size_class: acc.when(size >= size_class[0], size_class[1]),
        smaller_classes,
        when(size >= min_size, num_groups),
    )


def _prefix_length(size: Column, percent: int) -> Column:
    """Return the prefix length that holds ``g + 1`` shared tokens of any match, for the larger line's ``g`` groups."""
    same_class_length = floor(size * (100 - percent) / 100) + _group_count(
        size, percent
    )
    larger_class_lengths = (
        when(
            (size < min_size) & (100 * size >= percent * min_size),
            floor((100 * size - percent * min_size) / (100 + percent)) + num_groups,
        )
        for min_size, num_groups in _size_classes(percent)[1:]
    )
    return greatest(same_class_length, *larger_class_lengths) + 1


def _deduplicate_exact_lines(
    lines: DataFrame, to_token: Callable[[Column], Column], percent: int
) -> DataFrame:
    """Return the first occurrence of each line, with the ``size``, bitmaps and ``prefix`` of its token set.

    Blank lines are never deduplicated. ``group_bits`` is the bitmask that selects a token's group. It is precomputed
    here because Spark would otherwise re-evaluate it for every token pair.
    """
    size = col("size")
    is_blank = ltrim("line", lit(f" {_NON_SPACE_WHITESPACE}")) == ""
    dedup_key = when(is_blank, concat_ws("\n", *_LINE_KEY)).otherwise(col("line"))
    digests = {f"digest_{seed}": xxhash64(lit(seed), dedup_key) for seed in (1, 2)}
    hashes = transform(_split_on_spaces("line"), lambda word: xxhash64(word))
    tokens = sort_array(transform("hashes", to_token))
    prefix = F.slice(tokens, 1, _prefix_length(size, percent).cast("int"))
    return (
        keep_first(lines.withColumns(digests), list(digests), *_LINE_KEY)
        .withColumn("hashes", array_except(hashes, array(xxhash64(lit("")))))
        .withColumn("size", F.size("hashes").cast("long"))
        .transform(_with_bitmaps)
        .select(
            *_SIGNATURE_COLUMNS,
            (_group_count(size, percent) - 1).alias("group_bits"),
            prefix.alias("prefix"),
        )
    )


def _with_bitmaps(lines: DataFrame) -> DataFrame:
    """Add the parity bitmap ``bits`` of all ``hashes`` and, for long lines, one per upper quarter of the hash range.

    A long line's hashes are sorted and sliced at sentinel values between the quarters, so each hash is processed only
    once. The slices are separate columns so that Spark generates code for them; the arguments of a higher-order
    function are interpreted.
    """
    is_long = col("size") > _LONG_LINE_THRESHOLD
    boundaries = [
        0,
        *(array_position("marked", start).cast("int") for start in _QUARTER_STARTS),
        F.size("marked") + 1,
    ]
    lowest_quarter, *upper_quarters = (
        F.slice("marked", lower + 1, upper - lower - 1)
        for lower, upper in pairwise(boundaries)
    )
    hash_slices = {
        "bits": coalesce(lowest_quarter, "hashes"),
        **dict(zip(_QUARTER_BITMAP_COLUMNS, upper_quarters)),
    }
    folded_bitmap = reduce(
        lambda acc, name: acc.bitwiseXOR(zeroifnull(name)),
        _QUARTER_BITMAP_COLUMNS,
        col("bits"),
    )
    return (
        lines.withColumn(
            "marked", when(is_long, sort_array(concat("hashes", lit(_QUARTER_STARTS))))
        )
        .withColumns(hash_slices)
        .withColumns(
            {
                name: when(isnotnull(name), _parity_bitmap(col(name)))
                for name in hash_slices
            }
        )
        .withColumn("bits", folded_bitmap)
    )


def _parity_bitmap(hashes: Column) -> Column:
    """Return a 64-bit bitmap in which each hash toggles one bit."""
    masks = _array_literal([*(1 << bit for bit in range(63)), -(1 << 63)])
    return aggregate(
        hashes,
        lit(0).cast("long"),
        lambda acc, word_hash: acc.bitwiseXOR(masks[word_hash.bitwiseAND(63)]),
    )


def _build_postings(
    signatures: DataFrame,
    percent: int,
    token_filter: Callable[[DataFrame], DataFrame] = lambda tokens: tokens,
) -> DataFrame:
    """Emit a posting for each pair of a prefix ``token`` passing ``token_filter`` and a rarer token in its group.

    ``key`` is the hash of the pair, and ``position`` is that of the more frequent token. A token is also paired with
    itself if a match could share just one token or reach ``_HUGE_LINE_THRESHOLD``.
    """
    size, position = col("size"), col("position")
    needs_self_pair = (percent * size <= 100) | (
        100 * size >= percent * _HUGE_LINE_THRESHOLD
    )
    offset = when(size >= _HUGE_LINE_THRESHOLD, position).otherwise(0)
    paired_tokens = F.slice(
        "prefix", offset + 1, position - offset + needs_self_pair.cast("int")
    )
    return (
        signatures.select("*", posexplode("prefix").alias("position", "token"))
        .transform(token_filter)
        .withColumn("partner", explode(paired_tokens))
        .filter(
            col("token").bitwiseXOR(col("partner")).bitwiseAND(col("group_bits")) == 0
        )
        .select(
            xxhash64("token", "partner").alias("key"),
            "token",
            *_SIGNATURE_COLUMNS,
            "position",
        )
    )


def _is_candidate_pair(percent: int) -> Column:
    """Return whether the postings ``own`` and ``other`` pass the bitmap, length and positional filters.

    A true match always passes on its first shared key. Before that key's position, the two lines share at most one
    token per group.
    """
    size = col("own.size")
    other_size = col("other.size")
    max_size = greatest(size, other_size)

    def is_within_threshold(num_differing: Column) -> Column:
        return (100 + percent) * num_differing <= (100 - percent) * (size + other_size)

    folded_diff, *quarter_diffs = (
        col(f"own.{name}").bitwiseXOR(col(f"other.{name}"))
        for name in ("bits", *_QUARTER_BITMAP_COLUMNS)
    )
    lowest_quarter_diff = reduce(
        lambda acc, diff: acc.bitwiseXOR(diff), quarter_diffs, folded_diff
    )
    bitmap_filter = is_within_threshold(bit_count(folded_diff))
    wide_bitmap_filter = is_within_threshold(
        zeroifnull(sum(map(bit_count, [lowest_quarter_diff, *quarter_diffs])))
    )
    length_filter = 100 * least(size, other_size) >= percent * max_size
    min_suffix_length = least(
        size - col("own.position"), other_size - col("other.position")
    )
    positional_filter = is_within_threshold(
        size + other_size - 2 * (min_suffix_length + _group_count(max_size, percent))
    )
    return bitmap_filter & length_filter & wide_bitmap_filter & positional_filter


def _find_long_posting_lists(
    signatures: DataFrame, percent: int, lane_lines: int
) -> DataFrame:
    """Return the ``key`` and ``token`` of the posting lists estimated by sampling to exceed ``lane_lines`` lines.

    The estimate only selects the join strategy and does not affect the result.
    """
    sample_interval = max(lane_lines // _SAMPLES_PER_LONG_LIST, 1)
    sampled_postings = _build_postings(
        signatures.filter(xxhash64(*_LINE_KEY) % sample_interval == 0), percent
    )
    return (
        sampled_postings.groupBy("key", "token")
        .count()
        .filter(col("count") * sample_interval > lane_lines)
        .drop("count")
    )


def _build_postings_for_lists(
    posting_lists: DataFrame, signatures: DataFrame, percent: int
) -> DataFrame:
    """Build the postings of the given ``posting_lists``, prefiltering tokens before they are paired."""
    postings = _build_postings(
        signatures,
        percent,
        lambda tokens: bloom_prefilter(tokens, posting_lists, ["token"]),
    )
    return lookup(postings, posting_lists, ["key"], row_id="doc_id", how="left_semi")


def _find_candidates(
    signatures: DataFrame, percent: int, lane_lines: int, store: Store
) -> DataFrame:
    """Return each candidate posting as ``own``, with its key's salt bucket count (``lanes``) and first line.

    ``_OTHER_LINE_KEY`` identifies that first line, and ``alike`` is whether the pair passes the filters. Long posting
    lists bypass the semi-join, so no single task has to process a whole skewed key.
    """
    long_lists = store(_find_long_posting_lists(signatures, percent, lane_lines))
    has_long_lists = not long_lists.isEmpty()
    num_partitions = max(
        estimate_size_bytes(signatures) // (_NUM_PASSES * _BYTES_PER_TASK),
        get_shuffle_partitions(signatures.sparkSession),
    )
    same_key_other_line = expr(
        "own.key = other.key AND (own.doc_id <> other.doc_id OR own.line_no <> other.line_no)"
    )
    join_condition = same_key_other_line & _is_candidate_pair(percent)
    posting_columns = [
        "key",
        *_LINE_KEY,
        struct(*_SIGNATURE_COLUMNS, "position").alias("own"),
    ]

    def build_filter_pass(pass_idx: int) -> DataFrame:
        postings = _build_postings(
            signatures,
            percent,
            lambda tokens: tokens.filter(col("token") % _NUM_PASSES == pass_idx),
        )
        if has_long_lists:
            postings = lookup(
                postings, long_lists, ["key"], row_id="doc_id", how="left_anti"
            )
        # Both sides reuse one shuffle. A repartition would prevent that, as Spark pushes the semi-join below it.
        own, other = map(postings.alias, ("own", "other"))
        candidates = own.join(
            other.hint("shuffle_hash"), join_condition, "left_semi"
        ).select(*posting_columns)
        # Few postings pass, so rebalance to avoid the overhead of writing and reading one small file per task.
        candidates = candidates.hint("rebalance", "key")
        return candidates.withColumns(
            {"other": F.min("own").over(Window.partitionBy("key")), "lanes": lit(1)}
        )

    candidate_dfs = [build_filter_pass(pass_idx) for pass_idx in range(_NUM_PASSES)]
    if has_long_lists:
        skewed_postings = store(
            _build_postings_for_lists(long_lists, signatures, percent).select(
                *posting_columns
            )
        )
        num_salts = ceil(count("*") / lane_lines).alias("lanes")
        key_stats = store(
            skewed_postings.groupBy("key").agg(F.min("own").alias("other"), num_salts)
        )
        candidate_dfs.append(
            lookup(skewed_postings, key_stats, ["key"], row_id="doc_id", how="inner")
        )
    first_line_key = [
        col(f"other.{name}").alias(alias)
        for name, alias in zip(_LINE_KEY, _OTHER_LINE_KEY)
    ]
    output_columns = [
        "key",
        *_LINE_KEY,
        "own",
        "lanes",
        *first_line_key,
        _is_candidate_pair(percent).alias("alike"),
    ]
    with override_shuffle_partitions(signatures.sparkSession, num_partitions):
        return union_by_name(store(df.select(*output_columns)) for df in candidate_dfs)


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Return the lines among ``candidates`` that match an earlier line."""
    later_postings = candidates.filter(
        "other_doc_id <> doc_id OR other_line_no <> line_no"
    )
    # Near-duplicates share almost all of their keys, so there are far fewer distinct pairs than postings.
    first_line_pairs = store(
        later_postings.groupBy(*_LINE_KEY, *_OTHER_LINE_KEY).agg(
            bool_or("alike").alias("alike")
        )
    )
    line_keys = first_line_pairs.select(*_LINE_KEY).union(
        first_line_pairs.select(*_OTHER_LINE_KEY)
    )
    lines = store(
        bloom_prefilter(
            _explode_lines(bloom_prefilter(docs, line_keys, ["doc_id"])),
            line_keys,
            _LINE_KEY,
        )
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        other_lines = lines.toDF(*_OTHER_LINE_KEY, "other_line")
        pairs = lookup(
            pairs, other_lines, _OTHER_LINE_KEY, row_id="doc_id", how="inner"
        ).join(lines, _LINE_KEY)
        words, other_words = (
            array_except(_split_on_spaces(line_col), array(lit("")))
            for line_col in ("line", "other_line")
        )
        overlap = F.size(words).cast("long") - F.size(array_except(words, other_words))
        total_size = F.size(words).cast("long") + F.size(other_words)
        match_flags = pairs.groupBy(*_LINE_KEY).agg(
            bool_or((100 + percent) * overlap >= percent * total_size).alias("matches")
        )
        return match_flags.filter("matches").select(*_LINE_KEY)

    matched = store(verify_pairs(first_line_pairs.filter("alike")))

    all_salts = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    salt = pmod(xxhash64(*_LINE_KEY), col("lanes")).alias("lane")
    unmatched = first_line_pairs.select(*_LINE_KEY).join(
        matched, _LINE_KEY, "left_anti"
    )
    probes = bloom_prefilter(later_postings, unmatched, _LINE_KEY).join(
        matched, _LINE_KEY, "left_anti"
    )
    probes = store(probes.select("key", "lanes", "own"))
    salted_postings = bloom_prefilter(candidates, probes, ["key"]).select(
        "key", salt, col("own").alias("other")
    )
    is_earlier = expr(
        "other.doc_id < own.doc_id OR other.doc_id = own.doc_id AND other.line_no < own.line_no"
    )
    pairs = (
        probes.select("key", all_salts, "own")
        .join(salted_postings, ["key", "lane"])
        .filter(is_earlier & _is_candidate_pair(percent))
    )
    pair_columns = (f"{side}.{name}" for side in ("own", "other") for name in _LINE_KEY)
    return matched.union(
        verify_pairs(
            store(
                pairs.select(*pair_columns)
                .toDF(*_LINE_KEY, *_OTHER_LINE_KEY)
                .distinct()
            )
        )
    )


def _aggregate_kept_lines(signatures: DataFrame, matched: DataFrame) -> DataFrame:
    """Return ``kept`` for each ``doc_id``: the sorted line numbers that are in ``signatures`` but not ``matched``.

    Line numbers are aggregated into 64-bit bitmaps, which is much cheaper than collecting them individually.
    """
    flagged_lines = union_by_name(
        lines.select(*_LINE_KEY, lit(lines is matched).alias("goes"))
        for lines in (signatures, matched)
    )
    bit_offset = col("line_no") % 64
    line_mask = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    kept_bitmap = bit_or(line_mask).bitwiseXOR(
        bit_or(when(col("goes"), line_mask).otherwise(0))
    )
    kept_line_numbers = F.filter(
        sequence("start", "last"), lambda line_no: getbit("staying", line_no % 64) == 1
    )
    # A document's lines are spread across partitions, so partial aggregation before the shuffle would not help.
    return (
        flagged_lines.repartition("doc_id")
        .groupBy("doc_id", (col("line_no") - bit_offset).alias("start"))
        .agg(kept_bitmap.alias("staying"), F.max("line_no").alias("last"))
        .groupBy("doc_id")
        .agg(sort_array(flatten(collect_list(kept_line_numbers))).alias("kept"))
    )
