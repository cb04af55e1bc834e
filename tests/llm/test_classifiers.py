import os

from pyspark.sql import functions as F

from airspark.llm.language_id import identify, train
from airspark.llm.license_scan import scan

from tests.llm.conftest import ODD_TEXTS


def test_held_out_languages(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.pmod("doc_id", F.lit(3)) == 0
    found = identify(documents.where(held_out), train(documents.where(~held_out)))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    assert found.where("score < 0 or score > 1").isEmpty()


def test_texts_without_letters_are_undetermined(docs):
    rows = [*enumerate(ODD_TEXTS), (None, "12 ?"), (None, "words here")]
    df = docs(rows).withColumn("lang_pred", F.lit(0))
    got = identify(df, train(df)).collect()
    assert {r["text"] for r in got if r["lang_pred"] == "und"} == {None, "", " ", "12 ?"} and len(got) == len(rows)
    assert identify(docs([]), train(docs([]))).collect() == []
    assert identify(docs([(1, "abc")]), train(docs([]))).first()["lang_pred"] == "und"


def test_license_notices(docs):
    plain = [f"{a} {b} walked to the {a} market and bought {b} apples" for a in ("green", "old", "small") for b in "abcdefgh"]
    cases = {"Released under the MIT License.": "MIT", "licensed under the apache license, version 2.0": "Apache-2.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL",
             "Licensed under the Zorbium License, Version 1.0.": "unknown", "A market under the bridge": "none",
             "// SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: GPL-2.0-only": "GPL",
             "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "SPDX-License-Identifier: Zorbium-1.0": "unknown"}
    rows = [*((i, f"{plain[i]}\n{notice}\n{plain[-i]}") for i, notice in enumerate(cases)), *enumerate(ODD_TEXTS + plain, 100)]
    got = {r["doc_id"]: r for r in scan(docs(rows)).collect()}
    assert [got[i]["license"] for i in range(len(cases))] == list(cases.values())
    assert all(r["license"] == "none" for i, r in got.items() if i >= 100)
    assert got[0]["notices"][0]["paragraph"] == 1
    assert scan(docs([])).collect() == []
