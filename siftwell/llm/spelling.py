"""Group the misspellings in a corpus under much more frequent words at edit distance 1.

The vocabulary stays distributed. Words are bucketed by length, along with the longer words queried against them. An
oversized bucket is split by halving the range of possible edit positions: words that differ only within one half match
everywhere else, so that prefix and suffix become the new bucket key. Each task builds FM-indexes over the words in its
buckets and searches them with `fm_index`.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    lower,
    map_from_entries,
    octet_length,
    regexp_extract_all,
    shiftright,
    struct,
    translate,
    when,
)

from siftwell.llm.buckets import assign_buckets, map_buckets
from siftwell.llm.documents import document_key
from siftwell.llm.fm_index import FmIndex, Words
from siftwell.llm.tasks import Columns
from siftwell.operators.joins import join_small_side
from siftwell.sources.scratch import materialize, workspace

# ASCII letters plus the Latin-1 range that contains the accented letters.
LETTER = r"[A-Za-zÀ-ÿ]"

_PAIR_SCHEMA = "word string, n bigint, other string, other_n bigint"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)

WriteFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class VariantGrouper:
    """Groups spelling variants among words with at least `min_length` code points and `min_count` occurrences.

    Two words are neighbors if they differ by one inserted, deleted or substituted code point. A word's preferred `form`
    is its most frequent neighbor, if that is at least `min_ratio` times as frequent. Ties are broken by code point
    order. `bucket_size` limits the words that must be processed in one task and does not affect the result.
    """

    min_length: int = 7
    min_count: int = 2
    min_ratio: int = 10
    bucket_size: int = 4096

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.min_ratio <= 1:
            raise ValueError("min_length must be positive, and min_ratio above 1")

    def occurrences(self, docs: DataFrame) -> DataFrame:
        """Extract a (`doc_id`, `word`) row for each run of at least `min_length` `LETTER`s in `text`, ASCII-lowercased.

        Null and empty texts produce no rows, duplicate rows are counted separately, and other columns are ignored.
        """
        matches = regexp_extract_all("text", lit(f"{LETTER}{{{self.min_length},}}"), 0)
        # `lower` is many times faster than `translate`, but would also lowercase accented capitals.
        has_accented_upper = (octet_length("word") > length("word")) & col(
            "word"
        ).rlike(r"[À-Þ]")
        ascii_lower = translate("word", string.ascii_uppercase, string.ascii_lowercase)
        words = docs.select("doc_id", explode(matches).alias("word"))
        return words.withColumn(
            "word", when(has_accented_upper, ascii_lower).otherwise(lower("word"))
        )

    def groups(self, occurrences: DataFrame) -> DataFrame:
        """Aggregate `word` occurrences into one row per vocabulary word, skipping nulls.

        Each row has the word's preferred `form` (or null), its `root` (the end of its chain of forms), its count `n`,
        its neighbor count `n_near`, and its form's count `form_n`. Empty input produces no rows. Other columns are
        ignored.
        """
        word_counts = (
            occurrences.where(length("word") >= self.min_length)
            .groupBy("word")
            .agg(count("*").alias("n"))
        )
        with workspace(occurrences.sparkSession) as write:
            vocabulary = write(word_counts.where(col("n") >= self.min_count))
            words = write(
                self._with_forms(vocabulary, self.near_pairs(vocabulary, write))
            )
            roots = _resolve_roots(
                words.where("form IS NOT NULL").selectExpr("word", "form AS root"),
                write,
            )
            with_roots = join_small_side(words, roots, ["word"], ["word"], "left")
            return materialize(
                with_roots.selectExpr(
                    "word", "form", "nvl(root, word) AS root", "n", "n_near", "form_n"
                )
            )

    def respell(self, docs: DataFrame, groups: DataFrame) -> DataFrame:
        """Replace each variant in `text` with its root from `groups`, which may come from a different corpus.

        The root follows the variant's case if the variant is uppercase or capitalized. Text between words, null texts,
        duplicate rows and other columns are preserved. Each task receives only the variants found in its own texts.
        """
        variants = materialize(groups.where("root != word").select("word", "root"))
        occurrences = self.occurrences(
            docs.select(document_key().alias("doc_id"), "text")
        ).toDF("document", "word")
        variants_by_doc = join_small_side(
            occurrences, variants, ["word"], ["document"]
        ).groupBy("document")
        roots = materialize(
            variants_by_doc.agg(
                map_from_entries(collect_set(struct("word", "root"))).alias("roots")
            )
        )
        with_roots = docs.select(document_key(), struct("*").alias("row")).join(
            roots, "document", "left"
        )
        corrected_text = arrow_udf(_normalize_spelling, "string")("row.text", "roots")
        return with_roots.select(
            col("row").withField("text", corrected_text).alias("row")
        ).select("row.*")

    def near_pairs(
        self, vocabulary: DataFrame, write: WriteFn = materialize
    ) -> DataFrame:
        """Return each pair of words at edit distance 1 once, as (`word`, `n`, `other`, `other_n`).

        `vocabulary` must be a materialized table of distinct `word` values and their counts `n`.
        """
        # Each word is queried against the words of each target `length`, for an edit position in [`low`, `high`).
        lengths = vocabulary.selectExpr(
            "word", "n", "explode(array(length(word), length(word) - 1)) AS length"
        )
        searches = lengths.where(col("length") >= self.min_length).selectExpr(
            "*", "0 AS low", "length + 1 AS high"
        )
        bucket_key = [
            "length",
            "low",
            expr("left(word, low)"),
            expr("right(word, length - high)"),
        ]
        low, high = F.min("low"), F.max("high")
        middle = shiftright(low + high, 1)
        halves = array(struct(low, middle), struct(middle, high)).cast(
            "array<struct<low:int,high:int>>"
        )
        bucketed = assign_buckets(
            searches,
            "word",
            bucket_key,
            when(low < middle, halves),
            self.bucket_size,
            write,
        )
        return map_buckets(bucketed, _search, _PAIR_SCHEMA)

    def _with_forms(self, vocabulary: DataFrame, pairs: DataFrame) -> DataFrame:
        symmetric_pairs = array(
            struct("*"), struct("other", "other_n", "word", "n").cast(pairs.schema)
        )
        neighbors = pairs.select(inline(symmetric_pairs)).unionByName(
            vocabulary, allowMissingColumns=True
        )
        meets_min_ratio = col("other_n") >= self.min_ratio * col("n")
        candidate = when(
            meets_min_ratio, struct((-col("other_n")).alias("rank"), "other")
        )
        aggregated = neighbors.groupBy("word", "n").agg(
            count("other").alias("n_near"), F.min(candidate).alias("best")
        )
        return aggregated.selectExpr(
            "word", "best.other AS form", "n", "n_near", "-best.rank AS form_n"
        )


def _search(searches: pa.RecordBatch) -> Iterator[Columns]:
    """Build an FM-index of the target words and run the searches. Each can only match words in its own bucket."""
    encoded = searches["word"].dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()
    code_points = np.frombuffer(
        "".join(encoded.dictionary.to_pylist()).encode("utf-32-le"), "<u4"
    )
    alphabet, symbols = np.unique(code_points, return_inverse=True)
    words = Words.of(symbols + 1, lengths)

    is_longer = lengths[word_ids] > searches["length"].to_numpy()
    target_ids, first_indices = np.unique(word_ids[~is_longer], return_index=True)
    if len(target_ids):
        low, high = (
            words.starts[word_ids] + searches[name].to_numpy()
            for name in ("low", "high")
        )
        query_indices, match_indices = FmIndex(
            words.take(target_ids), len(alphabet) + 1
        ).one_error(words.text, low, high, is_longer)
        queries = searches.take(query_indices)
        matches = searches.take(
            np.flatnonzero(~is_longer)[first_indices[match_indices]]
        )
        yield {
            "word": queries["word"],
            "n": queries["n"],
            "other": matches["word"],
            "other_n": matches["n"],
        }


def _normalize_spelling(texts: pa.Array, roots: pa.Array) -> pa.Array:
    def replace_variants(text: str, doc_roots: dict[str, str]) -> str:
        return re.sub(
            f"{LETTER}+",
            lambda match: _root_with_matching_case(match[0], doc_roots),
            text,
        )

    rows = zip(texts.to_pylist(), roots.to_pylist())
    return pa.array(
        [
            replace_variants(text, dict(doc_roots)) if doc_roots else text
            for text, doc_roots in rows
        ],
        texts.type,
    )


def _root_with_matching_case(word: str, roots: dict[str, str]) -> str:
    if (root := roots.get(word.translate(_TO_LOWER))) is None:
        return word
    n_upper = len(root) if word.isupper() else int(word[0].isupper())
    return root[:n_upper].translate(_TO_UPPER) + root[n_upper:]


def _resolve_roots(edges: DataFrame, write: WriteFn) -> DataFrame:
    """Resolve each `word` to its final `root` by pointer doubling. Chains are short, as counts grow geometrically."""
    while True:
        next_hops = write(
            join_small_side(
                edges, edges.toDF("root", "further"), ["root"], ["word"], "left"
            )
        )
        if next_hops.where("further IS NOT NULL").isEmpty():
            return next_hops.select("word", "root")
        edges = next_hops.selectExpr("word", "nvl(further, root) AS root")
