"""Texts without spaces: same results as ever, in time that grows with their length. All texts are made up."""

import random
import time

from tokenizers import Tokenizer

from quotelake.llm import bpe, pseudonyms


def test_long_words_equal_the_public_tokenizer():
    rnd = random.Random(1)
    public = Tokenizer.from_file(bpe.default_vocabulary())
    codec = bpe.codec(bpe.default_vocabulary())
    alphabets = ["ab", "aeinrst", "abcdefghijklmnopqrstuvwxyz", "éèàß", "=-", "0123456789"]
    texts = ["".join(rnd.choices(a, k=n)) for a in alphabets for n in (510, 513, 1500, 6000)] + ["a" * 3000, "the" * 900]
    assert codec.encode(texts) == [b"".join(i.to_bytes(4, "little") for i in public.encode(t, add_special_tokens=False).ids) for t in texts]


def test_a_million_letters_end_in_seconds(spark):
    text = "".join(random.Random(2).choices("abcdefgh", k=1_000_000))
    start = time.time()
    ids = bpe.codec(bpe.default_vocabulary()).encode([text])[0]
    assert len(ids) > 4 and time.time() - start < 60
    df = spark.createDataFrame([(1, text + " a.b@example.com 10.0.0.1"), (2, "a-" * 300_000 + " a.b@example.com")], "doc_id long, text string")
    start = time.time()
    found = {r["doc_id"]: r for r in pseudonyms.pseudonymise(df, "key").collect()}
    assert time.time() - start < 60
    assert found[1]["text"].startswith(text + " user") and found[1]["n_replaced"] == 2 and found[2]["n_replaced"] == 1


def test_the_key_stays_for_a_session(spark):
    assert pseudonyms.secret_key(spark) == pseudonyms.secret_key(spark) != "quotelake"
