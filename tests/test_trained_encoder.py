"""The encoder trained on the catalog finds schemes again, survives saving, and embeds profiles."""

import numpy as np

from schemefit.operators.trained_encoder import TrainedEncoder, train_encoder
from schemefit.plans.encoder import train_text_encoder_job
from schemefit.plans.match import profiles


def test_it_finds_earlier_versions_better_than_hashing(spark, sf001, tmp_path):
    embedded, shares = train_text_encoder_job(spark, sf001, f"{tmp_path}/model")
    assert shares["trained"] >= shares["hashing"] + 0.1, shares
    rows = embedded.collect()
    assert embedded.columns == ["slug", "scraped_at", "held_out", "embedding"]
    assert len({(r.slug, r.scraped_at) for r in rows}) == len(rows) and sum(r.held_out for r in rows) >= 50
    assert all(len(r.embedding) == 384 and abs(np.linalg.norm(r.embedding) - 1) < 1e-5 for r in rows if r.embedding)
    encoder = TrainedEncoder.load(spark, f"{tmp_path}/model/encoder")
    embedded = encoder.embed(profiles(spark, sf001), "profile")
    assert embedded.columns == ["request_id", "profile", "embedding"] and embedded.where("embedding IS NOT NULL").count() > 0


def test_odd_texts(spark):
    texts = [None, "", "--", "one", "one two", "one two", "three one two", "unseen", "ONE Two"]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id long, text string, embedding int")
    vectors = {r.id: r.embedding for r in train_encoder(df.where("id < 7"), "text").embed(df.repartition(3), "text").collect()}
    assert [vectors[i] is None for i in range(9)] == [True, True, True, False, False, False, False, True, False]
    assert vectors[4] == vectors[5] == vectors[8] != vectors[3]
    assert train_encoder(df.limit(0), "text").embed(df, "text").where("embedding IS NOT NULL").count() == 0
