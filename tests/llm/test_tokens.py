import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm import curve_packing, token_files
from shoplens.llm.tables import ship_package
from shoplens.llm.word_tokens import TextEncoder
from shoplens.session import run_dir
from tests.llm.samples import odd_texts, table


def whole_ids(name, texts, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_each_token_lies_in_one_piece(spark):
    ship_package(spark)
    texts = odd_texts()
    ids = whole_ids(curve_packing.TOKENIZER, texts, 1)
    got = curve_packing.pack_along_curve(table(spark, texts)).collect()
    for r in got:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == crc(ids[r.doc_id][r.start : r.start + r.length])
    covered = sorted((r.doc_id, r.start + i) for r in got for i in range(r.length))
    assert covered == [(d, i) for d, own in enumerate(ids) for i in range(len(own))]
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    assert curve_packing.pack_along_curve(table(spark, ["x"]).limit(0)).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    side = np.arange(8)
    cells = np.array([(a, b, c) for a in side for b in side for c in side])
    keys = curve_packing.hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1)
    assert (steps == 1).all()


def test_files_give_back_all_ids(spark):
    ship_package(spark)
    texts = odd_texts()
    path = run_dir(spark, "test_token_files")
    token_files.write_token_files(table(spark, texts).repartition(4), path)
    ids = whole_ids(token_files.TOKENIZER, texts, 2)
    starts = np.cumsum([0] + [len(x) for x in ids]).tolist()
    got = sorted(map(tuple, token_files.file_index(spark, path).collect()))
    assert got == [(i, starts[i], len(x), crc(x)) for i, x in enumerate(ids)]


@pytest.mark.parametrize("n", [1, 5, 1024, 400_000])
def test_blocks_decode_whole_and_in_part(n):
    ids = np.random.default_rng(n).zipf(1.3, n) % 5000
    table = token_files.FrequencyTable.counted(np.bincount(ids))
    checkpoints, words = token_files.encode_block(ids, table)
    assert (token_files.decode_block(checkpoints, words, n, table) == ids).all()
    part = slice(n * 2 // 3, n * 2 // 3 + 50)
    assert (token_files.decode_block(checkpoints, words, n, table, part.start, part.stop) == ids[part]).all()
    if n > 100_000:
        p = np.bincount(ids)[np.unique(ids)] / n
        assert len(words) < 1.02 * -(p * np.log2(p)).sum() * n / 8 + 10_000


class CountingTokenizer:
    """Passes texts on to a tokenizer and counts them."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.texts = 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


@pytest.mark.parametrize("name", [token_files.TOKENIZER, curve_packing.TOKENIZER])
def test_plain_words_skip_the_splitting_of_texts(name):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder.tokenizer = counting = CountingTokenizer(encoder.tokenizer)
    # Words made up for the test.
    words = [a + b + c for a in ("Zor", "b\u00e9l", "QU", "\u00dfi") for b in ("ka", "mun", "\u00f1o", "Ti") for c in ("x", "ren", "lyp")]
    signs = ["{}", "({}", "{},", "\"{}'.", "_{}_"]
    others = ["{}'s", "'s{}", "{}12", "12{}", "\u03b1{}", "{}\u0301", "{}\u00d7", "  {}", "\u00a0{}", "\n\n{}"]
    plain = [" ".join(s.format(w) for w in words for s in signs), "\n".join(words)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(plain)] == [x[:-1] for x in whole_ids(name, plain, 0)]
    assert counting.texts < len(words)
    mixed = [" ".join(s.format(w) for w in words for s in others), *odd_texts()]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(mixed)] == [x[:-1] for x in whole_ids(name, mixed, 0)]


@pytest.mark.parametrize("name", [token_files.TOKENIZER, curve_packing.TOKENIZER])
def test_a_word_is_learnt_once_for_all_signs_around_it(name):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    # Words made up for the test.
    words = [a + b for a in ("zor", "b\u00e9l", "\u00dfi", "qu\u00e9") for b in ("ka", "mun", "\u00f1o", "t\u00e0")]
    texts = [" ".join(s.format(w) for w in words) for s in ("{}", "{},", "{}.", "{}***", "{}!?", "{};")]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [x[:-1] for x in whole_ids(name, texts, 0)]
    assert len(encoder.known) < 2 * len(words)


@pytest.mark.parametrize("name", [token_files.TOKENIZER, curve_packing.TOKENIZER])
def test_cuts_change_no_ids(name):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    marks = ["a", "B", "\u00e9", "\u00d7", "\u4000", "\u0301", "1", " ", " ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "'", "'s", "(", ",", "_", "\0"]
    draw = np.random.default_rng(3)
    # Random strings of marks whose order decides where tokens end.
    texts = ["".join(draw.choice(marks, draw.integers(0, 30))) for _ in range(3000)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [x[:-1] for x in whole_ids(name, texts, 0)]
