"""Count tokens in full texts using the vocabulary of a SentencePiece model file."""

from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from motorlake.llm.batches import TextBatch, apply_text_kernel
from motorlake.llm.rows import pack_rows, text_or_empty, unpack_rows
from motorlake.llm.unigram import PieceCounter


class UnigramTokenizer:
    """Counts tokens using a model's normaliser, pieces and scores. The file is read once and serialised with tasks.

    Counts come from the highest-scoring segmentation, which matches a unigram model's own tokenization. BPE models
    are loaded the same way, but their scores are ranks, so the counts differ from those produced by BPE merges.
    """

    def __init__(self, model_path: str | Path):
        self.model = Path(model_path).read_bytes()

    def __getstate__(self) -> dict:
        return {"model": self.model}

    def count(self, text: Column) -> Column:
        """Count tokens per text, excluding BOS and EOS. Control strings such as ``</s>`` are treated as plain text."""
        return apply_text_kernel(self.count_texts, "long", text)

    def count_texts(self, texts: TextBatch) -> pa.Array:
        """Return the token count of each text in a batch."""
        return pa.array(
            [
                self._counter.count(self._processor.normalize(text))
                for text in texts.strings()
            ],
            pa.int64(),
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _counter(self) -> PieceCounter:
        processor = self._processor
        piece_ids = range(self._processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = dict(
            zip(processor.id_to_piece(normal_ids), processor.get_score(normal_ids))
        )
        return PieceCounter(
            scores, byte_fallback=any(map(processor.is_byte, piece_ids))
        )


def count_tokens(documents: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Add ``n_tokens`` and ``n_bytes`` (UTF-8) for the ``text`` column. Both are 0 for null or empty text."""
    packed_df = pack_rows(documents, text=text_or_empty())
    return unpack_rows(
        packed_df,
        n_tokens=tokenizer.count(F.col("text")),
        n_bytes=F.octet_length("text").cast("long"),
    )
