"""Pack tokenized documents into fixed-capacity sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece. A bitset subset-sum over the other lengths then finds the
combination that minimizes unused capacity, and those pieces are removed from the pool. See Gupta
and Ho (1999), and Fleszar and Hindi, "New heuristics for one-dimensional bin-packing" (2002).

Only the piece count per length matters, and a combination stays optimal while enough of its pieces remain. The
packing plan is therefore computed from a histogram with at most ``capacity`` entries, and its size does not grow
with the corpus. Spark then ranks the pieces of each length and joins them to their planned slots.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
)

from sluicebox.llm.frames import (
    Annotator,
    annotate,
    materialize_and_release_shuffle,
    unique_column_name,
)
from sluicebox.llm.spans import let
from sluicebox.llm.tokenizer import (
    ID_BYTES,
    read_tokenizer_definition,
    text_encoder,
    get_tokenizer_path,
)
from sluicebox.session import shuffle_partitions, create_small_df

_BUCKETS_PER_PARTITION = 4


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = 4096,
    eos_id: int = 1,
    tokenizer_path: str | None = None,
    batch_mb: int = 16,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers); other columns are ignored. Null or empty text produces only
    ``eos_id``. Every row produces its own pieces, even if its id is null or duplicated.

    Text is encoded in batches of ``batch_mb``, using about 12x that in memory. Larger batches give the same output faster.
    """
    definition = read_tokenizer_definition(
        tokenizer_path or get_tokenizer_path("word_bpe_49k.json")
    )
    eos_bytes = lit(eos_id.to_bytes(ID_BYTES, "little"))
    piece_bytes = lit(capacity * ID_BYTES)

    def create_annotator() -> Annotator:
        encode = text_encoder(definition)

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = encode(texts)
            # Arrow would otherwise retain its pooled memory, even in an idle worker.
            pa.default_memory_pool().release_unused()
            return [ids]

        return encode_batch

    def split_into_pieces(ids: Column) -> Column:
        starts = sequence(lit(1), octet_length(ids), piece_bytes)
        return transform(starts, lambda start: ids.substr(start, piece_bytes))

    encoded = annotate(
        docs.select("doc_id", "text"),
        create_annotator,
        "ids binary",
        slice_bytes=batch_mb << 20,
    )
    pieces = posexplode(let(concat("ids", eos_bytes), split_into_pieces)).alias(
        "piece", "ids"
    )
    return encoded.select("doc_id", pieces).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        expr(f"octet_length(ids) div {ID_BYTES}").alias("length"),
        "ids",
    )


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset``, so that pieces in a sequence are contiguous.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. All columns are materialized once and shuffled once, so
    drop unneeded ones first. Pieces of equal length are distributed by a hash of ``doc_id`` and ``piece``; duplicate
    rows and rows with a null id each get their own slot. A piece whose length is null or outside [1, ``capacity``]
    gets nulls. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    bucket_col, rank_col, slot_col = (
        unique_column_name(pieces, base_name) for base_name in ("lane", "rank", "slot")
    )
    # Lengths can be heavily skewed, so rank within salted buckets and offset by the cumulative bucket sizes.
    salt = pmod(
        F.hash("doc_id", "piece"),
        lit(_BUCKETS_PER_PARTITION * shuffle_partitions(spark)),
    )
    salted = materialize_and_release_shuffle(pieces, "pieces").withColumn(
        bucket_col, struct("length", salt.alias("number"))
    )
    cumulative_window = Window.partitionBy(f"{bucket_col}.length").orderBy(
        f"{bucket_col}.number"
    )
    bucket_sizes = salted.groupBy(bucket_col).count()
    bucket_offsets = bucket_sizes.select(
        bucket_col,
        (F.sum("count").over(cumulative_window) - col("count")).alias(rank_col),
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy(bucket_col).orderBy("doc_id", "piece")) - 1
    )
    ranked = salted.join(bucket_offsets.hint("shuffle_hash"), bucket_col).withColumn(
        rank_col, col(rank_col) + rank_in_bucket
    )

    # Safe to collect: the histogram has at most ``capacity`` rows, and the capacity also bounds the plan size.
    histogram = dict(
        salted.filter(col("length").between(1, capacity))
        .groupBy("length")
        .count()
        .collect()
    )
    schema = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, copies bigint, offset bigint"
    slots = create_small_df(
        spark, list(_plan_slots(histogram, capacity)), schema
    ).select(struct("*").alias(slot_col))
    slot = col(slot_col)
    rank_in_slot = col(rank_col) - col(slot_col)["first_rank"]
    join_condition = (
        (col("length") == slot["length"])
        & (rank_in_slot >= 0)
        & (col(rank_col) < slot["end_rank"])
    )
    assignments = {
        "sequence_id": slot["first_sequence"]
        + call_function("div", rank_in_slot, slot["copies"]),
        "offset": slot["offset"] + rank_in_slot % slot["copies"] * slot["length"],
    }
    return (
        ranked.join(broadcast(slots), join_condition, "left")
        .withColumns(assignments)
        .drop(bucket_col, rank_col, slot_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Given a piece length histogram, yield each combination of lengths and the number of sequences that use it."""
    remaining = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        combination = Counter(
            [longest, *solve_subset_sum(lengths, remaining, capacity - longest)]
        )
        remaining[longest] += 1
        n_sequences = min(
            remaining[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            remaining[length] -= n_sequences * count
            if not remaining[length]:
                lengths.remove(length)
        yield combination, n_sequences


def solve_subset_sum(
    lengths: Sequence[int], available: Mapping[int, int], max_sum: int
) -> list[int]:
    """Return the piece lengths with the largest total not exceeding ``max_sum``. ``lengths`` must be sorted.

    Longer pieces are tried first, saving shorter ones for gaps that only they can fill.
    """
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length in reversed(lengths[: bisect_right(lengths, max_sum)]):
        for _ in range(available[length]):
            next_reachable = (reachable | reachable << length) & mask
            if next_reachable == reachable:
                break
            steps.append((length, reachable))
            reachable = next_reachable
        if reachable >> max_sum:
            break
    selected, total = [], reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected


def _plan_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one slot per length in each combination, mapping a range of piece ranks to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for combination, n_sequences in plan_bins(histogram, capacity):
        offset = 0
        for length, count in combination.items():
            yield length, next_rank[length], next_rank[
                length
            ] + n_sequences * count, first_sequence, count, offset
            next_rank[length] += n_sequences * count
            offset += length * count
        first_sequence += n_sequences
