"""Byte-level BPE over a given token rank table, implemented with Spark's higher-order functions.

Each word starts as an array of bytes, and a fold merges the best-ranked adjacent pair until none
remains. The ranks are a map literal in the query plan. Only distinct words are encoded: frequent words
once per corpus, into a bounded broadcast lookup table, and rare words once per document containing them.
This avoids shuffling the texts or their word sequences.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.corpus import text_or_empty
from marquee.llm.expressions import json_literal, let
from marquee.llm.kernels import pretokens
from marquee.llm.vocabulary import most_frequent_words, word_counts
from marquee.operators.joins import repartition_for_fanout
from marquee.session import cached

# The fold bit-packs each token into one integer: its merge rank with the next token, its position, and its id.
FIELD_BITS = 20
NO_TOKEN = 2**FIELD_BITS - 1
# Spark map lookups are linear scans, so the rank map is bucketed into a prime number of small maps.
N_RANK_MAPS = 16_381


@dataclass(frozen=True)
class BpeVocabulary:
    """A BPE vocabulary mapping each token to its rank, which is also its id."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for each of the 256 bytes."
            )
        if max(self.ranks.values()) >= NO_TOKEN:
            raise ValueError(f"Ranks must be below {NO_TOKEN}.")

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Self:
        """Load a rank file with one base64 token and its rank per line. `directory` defaults to $TOKENIZER_DIR."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, lines)
                }
            )

    def with_ranks(self, df: DataFrame) -> DataFrame:
        """Add the `ranks` column that `merge` needs. The optimizer inlines it, so it is never materialized per row.

        The literal is wrapped in a scalar subquery. This packs it into a single buffer that tasks
        deserialize quickly, and keeps megabytes of data out of the query plan's string representation.
        """
        ranks_df = df.sparkSession.sql("VALUES (0)").select(
            self._pair_ranks().alias("pair_ranks")
        )
        return df.withColumn("ranks", ranks_df.scalar())

    def merge(self, word: Column) -> Column:
        """Encode one word, given as bytes, into token ids. Among equally ranked pairs, the leftmost merges first."""
        byte_ids = json_literal(
            [self.ranks[bytes([byte])] for byte in range(256)], "array<bigint>"
        )
        ids = F.transform(
            F.split(F.decode(word, "ISO-8859-1"), ""),
            lambda byte: F.get(byte_ids, F.ascii(byte)),
        )
        return let(
            ids,
            lambda initial_ids: let(
                F.col("ranks"), lambda ranks: _apply_merges(initial_ids, ranks)
            ),
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to bytes. Unknown ids raise an error; null input returns null."""
        base64_tokens: list[str | None] = [None] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            base64_tokens[rank] = base64.b64encode(token).decode()
        # Only strings can be joined in one pass. The casts preserve the bytes, even if they are not valid UTF-8.
        token_lookup = json_literal(base64_tokens, "array<binary>").cast(
            "array<string>"
        )

        def decode_token(token_id: Column) -> Column:
            return F.coalesce(
                F.get(token_lookup, token_id),
                F.raise_error(F.concat_ws(" ", F.lit("No token"), token_id)),
            )

        return F.array_join(F.transform(ids, decode_token), "").cast("binary")

    def _pair_ranks(self) -> Column:
        """Build the bucketed map literals from each pair of adjacent token ids to the merged token's id."""
        buckets: list[dict[int, int]] = [{} for _ in range(N_RANK_MAPS)]
        for token, rank in self.ranks.items():
            for split in range(1, len(token)):
                if token[:split] in self.ranks and token[split:] in self.ranks:
                    pair = (self.ranks[token[:split]] << FIELD_BITS) + self.ranks[
                        token[split:]
                    ]
                    buckets[pair % N_RANK_MAPS][pair] = rank
        return json_literal(buckets, "array<map<string,bigint>>").cast(
            "array<map<bigint,bigint>>"
        )


def encode(
    docs: DataFrame, vocabulary: BpeVocabulary, max_frequent_words: int = 2**20
) -> DataFrame:
    """Tokenize each input row, returning doc_id and the token `ids` of its full text, without special tokens.

    Null and empty texts produce no ids, duplicate rows are each encoded, and empty input gives empty output.
    Words longer than 256 bytes are merged with a heap instead of the fold. Neither this nor
    `max_frequent_words`, which limits the broadcast table size, affects the resulting ids.
    """
    word_lookup = _build_word_lookup(docs, vocabulary, max_frequent_words)
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (word_lookup, vocabulary.ranks)
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch[0]}
                | pretokens.look_up(batch[1], *broadcast_lookup.value)
            )

    def assemble_ids(encoded_words: Column) -> Column:
        def append_next_word(run: Column, word_idx: Column) -> Column:
            return F.when(word_idx.isNull(), run).otherwise(
                F.concat(run, F.get(encoded_words, word_idx))
            )

        return F.flatten(F.zip_with("runs", "order", append_next_word))

    ids = let(F.transform("words", lambda word: vocabulary.merge(word)), assemble_ids)
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, words array<binary>, order array<int>, runs array<array<int>>"
    pretokenized = docs.select("doc_id", text_or_empty().cast("binary")).mapInArrow(
        look_up, schema
    )
    return vocabulary.with_ranks(pretokenized).select("doc_id", ids.alias("ids"))


def _apply_merges(ids: Column, ranks: Column) -> Column:
    """Repeatedly merge the lowest-ranked pair. A leading sentinel becomes the minimum once no merges remain."""

    def pack_token(position: Column, token_id: Column, next_id: Column) -> Column:
        pair = F.shiftleft(token_id, FIELD_BITS) + next_id
        rank = F.coalesce(
            F.get(ranks, (pair % N_RANK_MAPS).cast("int"))[pair], F.lit(NO_TOKEN)
        )
        return F.shiftleft(rank, 2 * FIELD_BITS) + position + token_id

    def merge_best_pair(tokens: Column, _: Column) -> Column:
        def merge_at(index: Column) -> Column:
            before, best, after = (
                F.get(tokens, index + offset) for offset in (-2, -1, 1)
            )
            new_id = F.shiftright(best, 2 * FIELD_BITS)
            updated = F.array(
                pack_token(_token_position(before), _token_id(before), new_id),
                pack_token(_token_position(best), new_id, _token_id(after)),
            )
            merged = F.concat(
                F.slice(tokens, 1, index - 2),
                updated,
                F.slice(tokens, index + 2, F.size(tokens)),
            )
            return F.when(index > 1, merged).otherwise(tokens)

        return let(F.array_position(tokens, F.array_min(tokens)).cast("int"), merge_at)

    with_sentinel = F.concat(F.array(F.lit(NO_TOKEN).cast("long")), ids)
    initial_tokens = F.transform(
        with_sentinel,
        lambda x, i: pack_token(
            F.shiftleft(i.cast("long"), FIELD_BITS), x, F.get(ids, i)
        ),
    )
    merged_tokens = F.aggregate(
        F.slice(ids, 2, F.size(ids)), initial_tokens, merge_best_pair
    )
    return F.transform(
        F.slice(merged_tokens, 2, F.size(ids)),
        lambda packed: _token_id(packed).cast("int"),
    )


def _token_position(token: Column) -> Column:
    return token.bitwiseAND(NO_TOKEN << FIELD_BITS)


def _token_id(token: Column) -> Column:
    return token.bitwiseAND(NO_TOKEN)


def _build_word_lookup(
    docs: DataFrame, vocabulary: BpeVocabulary, max_words: int
) -> pa.Table:
    """Build a word-to-ids table of frequent words followed by vocabulary tokens. Later entries take precedence."""
    with cached(
        word_counts(docs, pretokens.counted_words).where("count > 1")
    ) as counts:
        frequent = vocabulary.with_ranks(
            repartition_for_fanout(most_frequent_words(counts, max_words), "word")
        )
        encoded = frequent.select(
            "word", vocabulary.merge(F.col("word")).alias("ids")
        ).toArrow()
    # A word that is in the vocabulary maps directly to its token, even if the merges would not produce it.
    tokens = pa.table(
        [list(vocabulary.ranks), [[rank] for rank in vocabulary.ranks.values()]],
        schema=encoded.schema,
    )
    return pa.concat_tables([encoded, tokens])
