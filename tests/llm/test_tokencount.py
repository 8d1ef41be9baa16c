import os
from itertools import product

from tokenizers import Tokenizer, models

from conftest import tables
from streetlake.llm import tokencount

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_match_a_unigram_tokenizer(spark):
    scores = tokencount.unigram_scores(MODEL)
    model = Tokenizer(models.Unigram([("<unk>", 0.0), *scores.items()], 0, False))
    docs = spark.read.parquet(tables("sf0.001") + "/documents.parquet")
    got = {r.doc_id: r.n_tokens for r in tokencount.count_tokens(docs, MODEL).collect()}
    for r in docs.select("doc_id", "text").collect():
        words = [tokencount.MARK + w for w in r.text.split()]
        assert got[r.doc_id] == sum(len(model.encode(w).ids) for w in words)


def test_best_segmentation_by_trying_all():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.2, "aba": -4.0, "ba": -2.1}
    words = {"".join(w) for n in range(1, 7) for w in product("abé", repeat=n)}
    counts = tokencount.UnigramCounts(scores)
    counts.learn(words)

    def best(word):
        if not word:
            return 0.0, 0
        cut = [(scores[word[:i]] + best(word[i:])[0], 1 + best(word[i:])[1]) for i in range(1, len(word) + 1) if word[:i] in scores]
        other = (counts.unknown + best(word[1:])[0], len(word[0].encode()) + best(word[1:])[1])
        return max([*cut, other], key=lambda x: round(x[0], 9))

    for word in sorted(words)[::7]:
        total, tokens = best("▁" + word)
        ties = {tokens, counts[word]}
        assert len(ties) == 1 or _has_tie("▁" + word, scores, counts.unknown, total, counts[word]), word


def _has_tie(word, scores, unknown, total, tokens):
    """Whether some segmentation has the same score and the other number of tokens."""
    if not word:
        return abs(total) < 1e-6 and tokens == 0
    steps = [(scores[word[:i]], i, 1) for i in range(1, len(word) + 1) if word[:i] in scores] + [(unknown, 1, len(word[0].encode()))]
    return any(_has_tie(word[i:], scores, unknown, total - s, tokens - n) for s, i, n in steps if tokens >= n)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (1, None, 0), (None, " \n", 0), (2, "字" * 9000, 0)], "doc_id long, text string, n_tokens int")
    rows = [(r.doc_id, r.n_pretokens) for r in tokencount.count_tokens(docs, MODEL).collect()]
    assert sorted(rows, key=str) == [(1, 0), (1, 0), (2, 1), (None, 0)]
    assert tokencount.count_tokens(docs.limit(0), MODEL).count() == 0
