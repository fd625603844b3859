"""Token files with other tokenizers, and single tokens read from them."""

import json

from hierstat.llm import token_codes


def test_a_tokenizer_that_keeps_case_gets_whole_texts():
    settings = json.loads(token_codes.read_model(None, token_codes.TOKENIZER))
    settings["normalizer"]["normalizers"].pop()  # the step that lower-cases
    coder = token_codes.WordIds(json.dumps(settings).encode())
    texts = ["Hello World, HELLO world.", "", "été A.B"]
    assert not coder.by_word
    assert [x.tolist() for x in coder.encode([*map(str.encode, texts), None])] == [coder.tokenizer.encode(t).ids for t in texts] + [[]]


def test_single_tokens_come_from_the_files(spark):
    model = token_codes.read_model(None, token_codes.TOKENIZER)
    texts = {1: "One day, in May.", 2: None, 5: "word " * 2000 + "end"}
    files = token_codes.write_tokens(spark.createDataFrame([*texts.items()], "doc_id long, text string"), model)
    wanted = [(1, 0), (1, 3), (1, 99), (2, 0), (5, 1999), (5, 2000), (5, 2001), (7, 0)]
    found = {(r.doc_id, r.position): r.token for r in token_codes.tokens_at(files, spark.createDataFrame(wanted, "doc_id long, position int")).collect()}
    library = token_codes.WordIds(model).tokenizer
    ids = {k: [*library.encode(t or "").ids, token_codes.END_ID] for k, t in texts.items()}
    assert found == {(k, at): ids[k][at] if at < len(ids[k]) else None for k, at in wanted if k in ids}
