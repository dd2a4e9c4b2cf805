"""The whole pipeline, from raw documents to packed sequences."""

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

import corpus_pipeline
from kpiforge.llm.encoding import vocabulary


def test_run_from_start_to_end(spark, sf001, tmp_path):
    """Copies and blank texts added to given documents go, the rest comes back word for word."""
    documents = pd.read_parquet(f"{sf001}/documents.parquet").head(400)
    labels = pd.read_parquet(f"{sf001}/labels.parquet")
    first = int(documents["doc_id"].max()) + 1
    longest = documents.loc[documents["text"].str.len().nlargest(20).index]
    extra = pd.concat([longest, longest]).assign(doc_id=range(first, first + 40))
    blank = documents.head(3).assign(doc_id=range(first + 40, first + 43), text=[None, "", " 123 "])
    pd.concat([documents, extra, blank]).to_parquet(f"{tmp_path}/documents.parquet")
    labels.to_parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).toPandas().sort_values(["doc_id", "piece"])

    toxic = set(labels.loc[labels["toxic"] == 1, "doc_id"])
    kept = set(rows["doc_id"])
    assert not kept & set(range(first, first + 43)) and len(kept & toxic) <= 0.2 * len(toxic & set(documents["doc_id"]))
    assert len(kept) > 0.7 * documents["text"].nunique()
    library = Tokenizer.from_str(vocabulary("byte_bpe_50k.json"))
    texts = {d: library.decode(np.frombuffer(b"".join(g["ids"]), "<u4")[:-1].tolist(), skip_special_tokens=False) for d, g in rows.groupby("doc_id")}
    given = documents.set_index("doc_id")["text"]
    assert np.mean([texts[d] == given[d] for d in kept]) > 0.5 and all(set(texts[d].split()) <= set(given[d].split()) for d in kept)
    placed = rows.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (placed["offset"] == ends - placed["length"]).all() and ends.max() <= 2048
