"""Exact token counting that skips BPE merges for pre-tokens known to encode as a single token."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.llm.batches import sizes_to_offsets, make_text_udf
from dipscope.llm.documents import whole_text, with_struct_fields
from dipscope.llm.vocabulary import Vocabulary, read_tokenizer


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, without a shuffle.

    Counts match the ``tokenizers`` library with no BOS or EOS token added; a special token within
    a text counts as one. Rows are counted independently, regardless of ``doc_id``, and null or
    empty texts have zero bytes and zero tokens. Other columns pass through.
    """
    spark = docs.sparkSession
    vocabulary = read_tokenizer(tokenizer_path)
    counter_bc = spark.sparkContext.broadcast(
        TokenCounter(vocabulary, find_single_token_strings(vocabulary))
    )
    count_udf = make_text_udf(
        spark, lambda texts: counter_bc.value.count(texts), "bigint"
    )
    n_bytes = F.octet_length(whole_text()).cast("bigint").alias("n_bytes")
    return with_struct_fields(
        docs, F.struct(n_bytes, count_udf(whole_text()).alias("n_tokens"))
    )


def find_single_token_strings(vocabulary: Vocabulary) -> pa.BinaryArray:
    """Return the strings that encode as a single token, verified by running BPE once on each.

    Vocabulary membership is not enough: a string may only be a token inside words, and lower-rank
    merges may split it differently.
    """
    candidates = pa.array(sorted(set(vocabulary.tokens.values()) - {b""}), pa.binary())
    verified = candidates.filter(vocabulary.rules.merge(candidates).sizes == 1)
    return pa.concat_arrays([verified, pa.array(list(vocabulary.direct), pa.binary())])


@dataclass(frozen=True)
class TokenCounter:
    """Counts each pre-token in ``whole`` as one token and applies BPE merges only to the rest."""

    vocabulary: Vocabulary
    whole: pa.BinaryArray

    def count(self, texts: pa.Array) -> pa.Int64Array:
        terms = self.vocabulary.pre_tokenise(texts)
        pre_tokens = terms.distinct.cast(pa.binary())
        needs_merge = pc.invert(pc.is_in(pre_tokens, self.whole)).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(pre_tokens), np.int64)
        counts[needs_merge] = self.vocabulary.rules.merge(
            pre_tokens.filter(needs_merge)
        ).sizes
        return pa.array(
            np.diff(sizes_to_offsets(counts[terms.codes.values])[terms.codes.offsets])
        )
