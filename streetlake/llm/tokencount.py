"""Token counts under a unigram vocabulary, from one trie per batch of distinct pre-tokens.

A unigram tokenizer takes the segmentation with the highest sum of piece scores. Its forward scores
depend only on the characters so far, so pre-tokens that share a prefix share them too. The distinct
pre-tokens of a batch are walked in sorted order, which visits the nodes of their trie depth first:
each node's best score and token count are computed once, and kept for the words that end there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import log

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for the white space before a word
CACHED = 400_000


class UnigramCounts(dict):
    """Word to number of tokens, counting the mark before it. ``scores``: log probability of each piece.

    A character that no piece covers costs ``unknown`` and counts as its UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores, self.longest = scores, max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10.0

    def learn(self, words: set[str]) -> None:
        """Adds the counts of ``words``."""
        scores, longest, unknown = self.scores.get, self.longest, self.unknown
        best, count, last = [0.0], [0], ""  # forward scores and token counts along the path to the current node
        for plain in sorted(words):
            word = MARK + plain
            depth, most = 0, min(len(word), len(last))
            while depth < most and word[depth] == last[depth]:
                depth += 1
            del best[depth + 1:], count[depth + 1:]
            for end in range(depth + 1, len(word) + 1):
                char = word[end - 1]
                top, tokens = best[end - 1] + unknown, count[end - 1] + len(char.encode())
                for start in range(max(0, end - longest), end):
                    score = scores(word[start:end])
                    if score is not None and best[start] + score > top:
                        top, tokens = best[start] + score, count[start] + 1
                best.append(top)
                count.append(tokens)
            self[plain] = count[-1]
            last = word


@cache
def unigram_scores(model_file: str) -> dict[str, float]:
    """Pieces of a public vocabulary with log probabilities by Zipf's law over their order.

    The file lists pieces from frequent to rare but gives no probabilities.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    usual = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked = sorted(usual, key=lambda i: (-model.get_score(i), i))
    total = log(sum(1 / r for r in range(1, len(ranked) + 1)))
    return {model.id_to_piece(i): -log(r) - total for r, i in enumerate(ranked, 1)}


@cache
def _counts(model_file: str) -> UnigramCounts:
    return UnigramCounts(unigram_scores(model_file))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_pretokens, n_tokens`` of every row; a null or blank text has none.

    Pre-tokens are the words between white space, each with a leading mark.
    ``docs`` needs ``doc_id, text``; other columns are ignored and repeated rows are counted each.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _counts(model_file)
        for batch in batches:
            texts = [(t or "").split() for t in batch["text"].to_pylist()]
            if len(known) > CACHED:
                known.clear()
            known.learn(set().union(*texts).difference(known))
            yield pa.record_batch([batch["doc_id"], pa.array(map(len, texts), pa.int64()),
                                   pa.array([sum(map(known.__getitem__, t)) for t in texts], pa.int64())],
                                  names=["doc_id", "n_pretokens", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_pretokens long, n_tokens long")
