"""Compressed token files: whatever was written is read back, from any position."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revlens.llm import token_files
from tests.llm.plain import odd_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=40), max_size=12), st.integers(2, 4))
def test_compression_is_undone_exactly(texts, least):
    ids = np.array([i for text in texts for i in text], np.uint32)
    symbols, base, pairs, lengths = token_files.compress(ids, np.array([len(t) for t in texts], int), least)
    assert token_files.expand(symbols, base, pairs).tolist() == ids.tolist()
    row = {"base": base, "symbols": symbols.tobytes(), "pairs": pairs.tobytes(), "lengths": lengths.tobytes()}
    for begin, end in ((0, 5), (3, 4), (len(ids) // 2, len(ids)), (len(ids), len(ids) + 3)):
        assert token_files.Shard(row).ids(begin, end).tolist() == ids[begin:end].tolist()


def test_repeated_phrases_shrink():
    ids = np.tile(np.arange(50, dtype=np.uint32), 2000)
    symbols, base, pairs, lengths = token_files.compress(ids, np.array([len(ids)]))
    assert len(symbols) + 2 * len(pairs) < len(ids) / 20 and lengths.max() > 30
    assert (token_files.expand(symbols, base, pairs) == ids).all()


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "files")
    docs = odd_documents(spark)
    token_files.write_token_files(docs, TOKENIZER, path, end_id=2, shard_ids=500)
    return docs, path


def test_documents_read_back_as_the_tokenizer_gives_them(spark, written):
    from tokenizers import Tokenizer

    docs, path = written
    plain = Tokenizer.from_file(TOKENIZER)
    expected = sorted((-1 if r.doc_id is None else r.doc_id, plain.encode(r.text or "", add_special_tokens=False).ids + [2])
                      for r in docs.select("doc_id", "text").collect())
    found = token_files.read_documents(spark, path).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
    place = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == place and r.n_tokens == len(r.ids) // 4
        place += r.n_tokens
    ids = [r.doc_id for r in sorted(found, key=lambda r: r.start)]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])


def test_spans_read_back(spark, written):
    found = sorted(token_files.read_documents(spark, written[1]).collect(), key=lambda r: r.start)
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in found])
    for start, stop in ((0, 10), (480, 1100), (len(ids) - 7, len(ids) + 5), (5, 5)):
        assert token_files.read_span(spark, written[1], start, stop).tolist() == ids[start:stop].tolist()


def test_empty_table_and_unfit_tokenizer(spark, tmp_path):
    docs = odd_documents(spark).limit(0)
    token_files.write_token_files(docs, TOKENIZER, str(tmp_path / "none"), end_id=2)
    assert token_files.read_documents(spark, str(tmp_path / "none")).count() == 0
    with pytest.raises(ValueError, match="white space"):
        token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path / "x"), 2)


def test_words_are_encoded_alike_after_rare_ones_are_forgotten(monkeypatch):
    import pyarrow as pa

    from revlens.llm.words import Words

    monkeypatch.setattr(token_files, "REMEMBERED", 5)
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = token_files.WordIds(file.read())
    for text in ("common one", "common two three four five", "common six seven eight", "common one nine", "common ten"):
        ids, sizes = encoder.encode(Words(pa.array([text, None])))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids and sizes.tolist() == [len(ids), 0]
