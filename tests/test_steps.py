"""What write, export and migration jobs leave on disk, and how a stopped migration goes on."""

import glob
import os

import pytest

from docsift import KEY
from docsift.plans import documents
from docsift.sources import news


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def keys(df):
    return sorted(tuple(r) for r in df.select(*KEY).collect())


def test_each_page_is_one_file(spark, data_dir, tmp_path):
    found = documents.scroll_export(spark, data_dir, size=2, out_dir=str(tmp_path))
    sizes = [r["count"] for r in found.groupBy("page").count().orderBy("page").collect()]
    assert sizes[:-1] == [2] * (len(sizes) - 1) and len(sizes) > 1
    folders = glob.glob(f"{tmp_path}/*/page=*")
    assert len(folders) == len(sizes)
    assert all(len(glob.glob(f"{folder}/*.parquet")) == 1 for folder in folders)
    assert keys(found) == keys(news.articles(spark, data_dir).where("channel = 'breaking'"))


def test_survivors_of_a_delete_are_a_whole_table(spark, data_dir, tmp_path, caplog):
    caplog.set_level("INFO")
    found = documents.delete_by_query(spark, data_dir, out_dir=str(tmp_path))
    articles, left = news.articles(spark, data_dir), spark.read.parquet(glob.glob(f"{tmp_path}/*")[0])
    assert left.columns == articles.columns and keys(left) == keys(found)
    assert f"deleted {articles.count() - left.count()} articles" in caplog.text
