"""Token ids, their files and packed sequences against plain encoding, one text at a time."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from trackwell.llm import packing, token_files
from trackwell.llm.tokens import END_ID, TextEncoder, tokenizer_path

# Made-up texts with signs at which splitting rules differ.
TEXTS = ["a.b,c's it's!! don't", "x̸= a≠b é é. Á,", "  two  spaces .\n\n\tx", "ÅNG,stränge line_under a-b", "\x1c\x1da.\x1e b!",
         "I'm. we'll, they've;", "1.5kg,2 x² ½. ǅ, ß. ﬁ, İ.", "日本語。テスト.", "a<|endoftext|>b", "'s 's. x 's", "", None, " ",
         "word " * 3000, "x" * 5000]
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def plain_ids(file: str, texts: list) -> list[list[int]]:
    tokenizer = TextEncoder(tokenizer_path(file)).tokenizer
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID] for text in texts]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("file", FILES)
def test_words_encode_like_whole_texts(file):
    draw = random.Random(5)
    texts = TEXTS + ["".join(draw.choice("aBé .,'!\n\t1_̸İß日") for _ in range(40)) for _ in range(400)]
    found = TextEncoder(tokenizer_path(file)).documents(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == plain_ids(file, texts)


@pytest.mark.parametrize("file", FILES)
def test_new_words_of_letters_are_encoded_together(file):
    encoder, texts = TextEncoder(tokenizer_path(file)), []
    tokenizer = encoder.plain

    class Counting:
        def encode_batch_fast(self, some, **options):
            texts.extend(some)
            return tokenizer.encode_batch_fast(some, **options)

    encoder.plain = Counting()
    words = [a + b + c for a in "abcdefgh" for b in "éiou" for c in "klmn"]
    [found] = encoder.documents([" ".join(words)])
    assert len(texts) == 1
    assert [np.frombuffer(found, "<u4").tolist()] == plain_ids(file, [" ".join(words)])


@pytest.mark.parametrize("file", FILES)
def test_words_are_cut_at_white_space_and_signs_as_tokenizers_see_them(file):
    draw = random.Random(6)
    signs = "aé ×İı9.,'\"“”\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000\x1c\t\r\n\v\u0301\u0338Ж語"
    texts = ["".join(draw.choice(signs) for _ in range(draw.randrange(30))) for _ in range(3000)]
    encoder = TextEncoder(tokenizer_path(file))
    for some in (["", None], [" \n"], texts):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.documents(some)] == plain_ids(file, some)


def test_each_distinct_word_is_looked_up_once():
    class Counting(dict):
        count = 0

        def get(self, word):
            self.count += 1
            return super().get(word)

        def __getitem__(self, word):
            self.count += 1
            return super().__getitem__(word)

    encoder = TextEncoder(tokenizer_path(FILES[1]))
    encoder.known = Counting()
    texts = ["one two, three"] * 500
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.documents(texts)] == plain_ids(FILES[1], texts)
    assert encoder.known.count <= 2 * len(encoder.known)


def test_words_beyond_the_cache_are_encoded_too(monkeypatch):
    monkeypatch.setattr("trackwell.llm.tokens.WORD_CACHE_SIZE", 40)
    monkeypatch.setattr("trackwell.llm.tokens.BATCH_CHARS", 100)
    draw = random.Random(7)
    texts = [" ".join(draw.choice("abcdefgh") * draw.randrange(1, 20) for _ in range(12)) for _ in range(200)]
    encoder = TextEncoder(tokenizer_path(FILES[0]))
    for ids, expected in zip(encoder.documents(texts), plain_ids(FILES[0], texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert len(encoder.known) <= 40


def test_files_give_back_all_ids_in_order(spark, tmp_path):
    rows = [(i * 3, text, "other") for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows[::-1], "doc_id long, text string, tokens string")
    token_files.write_token_files(documents, tokenizer_path(FILES[1]), f"{tmp_path}/ids")
    back = token_files.read_token_files(spark, f"{tmp_path}/ids")
    ids, start = plain_ids(FILES[1], TEXTS), 0
    sums = {r.doc_id: r.ids_crc32 for r in token_files.token_checksums(back).collect()}
    for row, expected in zip(back.orderBy("doc_id").collect(), ids, strict=True):
        assert (row.start, row.n_tokens, row.tokens) == (start, len(expected), expected)
        assert sums[row.doc_id] == checksum(expected)
        start += len(expected)


def test_packed_pieces_fill_sequences_without_gaps(spark):
    draw = random.Random(1)
    texts = TEXTS + [" ".join(draw.choice("abcdef") for _ in range(draw.randrange(90))) for _ in range(300)]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(None, "no id", 1), (3, TEXTS[3], 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, number int")
    pieces = packing.pack_documents(documents, tokenizer_path(FILES[0]), 64).collect()
    ids = plain_ids(FILES[0], texts)
    lengths, sequences = defaultdict(int), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        if p.doc_id is not None:
            lengths[p.doc_id] += p.length
            assert p.ids_crc32 == checksum(ids[p.doc_id][p.start:p.start + p.length])
            assert p.length == 64 or p.piece == 0
    assert lengths == {i: len(x) * (2 if i == 3 else 1) for i, x in enumerate(ids)}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(p.length for p in pieces) // 64) + 1


def fewest_bins(sizes: tuple[int, ...], capacity: int) -> int:
    """By trying every bin for every piece."""
    best = len(sizes)

    def place(at: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if at == len(sizes):
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] + sizes[at] <= capacity:
                place(at + 1, [*bins[:i], bins[i] + sizes[at], *bins[i + 1:]])
        place(at + 1, [*bins, sizes[at]])

    place(0, [])
    return best


def test_bin_completion_finds_the_fewest_bins():
    draw = random.Random(2)
    for _ in range(60):
        sizes = tuple(sorted((draw.randrange(3, 20) for _ in range(9)), reverse=True))
        counts = {size: sizes.count(size) for size in sizes}
        fillings = packing.complete_bins(counts, 20)
        used = defaultdict(int)
        for filling, times in fillings:
            assert sum(length * copies for length, copies in filling) <= 20
            for length, copies in filling:
                used[length] += copies * times
        assert used == counts
        assert sum(times for _, times in fillings) == fewest_bins(sizes, 20)


def test_empty_tables(spark, tmp_path):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(nothing, tokenizer_path(FILES[0])).count() == 0
    token_files.write_token_files(nothing, tokenizer_path(FILES[0]), f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
