from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tallymart.llm.tokens import resolve_tokenizer_path
from tallymart.sources.tables import create_local_df
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text


def test_packed_sequences_reflect_all_pipeline_stages(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 100), "en", source)
        for n, source in enumerate("aaaaaaaabbcc")
    ]
    bad_rows = [
        (20, "too short", "en", "c"),
        (21, f"{generate_text(21, 10)} " * 10, "en", "c"),
        (22, generate_text(8, 100).replace(" ", "\n"), "en", "c"),
        (23, generate_text(10, 97), "en", "c"),
    ]
    docs_df = create_local_df(spark, clean_rows + bad_rows, DOCUMENT_SCHEMA)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    segments = corpus_pipeline.run(spark, str(tmp_path)).collect()

    copy_counts = Counter(segment.doc_id for segment in segments)
    assert [copy_counts.pop(doc_id) for doc_id in (8, 9, 10, 11)] == [2, 2, 3, 3]
    assert set(copy_counts) < set(range(8)) and set(copy_counts.values()) <= {1}
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    for segment in segments:
        token_ids = np.frombuffer(segment.ids, "<u4")[:-1].tolist()
        assert tokenizer.decode(token_ids) == generate_text(segment.doc_id, 100)
        assert segment.offset + segment.length <= 2048
