"""Test the corpus jobs via the CLI, chained through their output directories. All pages and texts are synthetic."""

import pytest

from clickmill import cli
from clickmill.llm import jobs
from clickmill.llm.vocabularies import vocabulary_path
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import LABELLED_DOCS_SCHEMA, PAGES_SCHEMA, generate_text


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()], jobs.ALL_JOBS
    )


@pytest.fixture
def read(spark, tmp_path):
    return lambda name, *columns: collect_sorted_rows(
        spark.read.parquet(str(tmp_path / name)).selectExpr(*columns)
    )


@pytest.fixture
def documents(spark, tmp_path):
    texts = [
        f"{generate_text(0, 80)} All rights reserved.",
        generate_text(1, 80, "de"),
        generate_text(1, 80, "de"),
        generate_text(3, 80),
        "short",
    ]
    rows = zip(range(5), texts, ["en", "de", "de", "en", None])
    make_df(spark, LABELLED_DOCS_SCHEMA, rows).coalesce(1).write.parquet(
        str(tmp_path / "documents")
    )


@pytest.mark.parametrize("job", jobs.ALL_JOBS)
def test_every_job_prints_help(run, job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(f"{job.__name__.replace('_', '-')} --help")
    assert exc_info.value.code == 0 and "--" in capsys.readouterr().out


def test_pages_are_archived_and_urls_classified(spark, run, read, tmp_path):
    hosts = ["hotcasino.net", "garden.net", "library.net", "news.org"]
    pages = [
        (page_id, f"http://{host}/a", "<title>hot garden</title>")
        for page_id, host in enumerate(hosts)
    ]
    make_df(spark, PAGES_SCHEMA, pages).write.parquet(str(tmp_path / "pages"))
    run("write-archives --pages ~/pages --output ~/archives")
    run("read-archives --archives ~/archives --output ~/records")
    run("train-url-filter --pages ~/pages --model ~/model --seeds casino")
    run(
        "judge-urls --pages ~/records --model ~/model --output ~/judged --rules block:org"
    )
    verdicts = dict(read("judged", "host", "verdict"))
    assert [verdicts[host] for host in hosts] == ["block", "allow", "allow", "block"]


def test_documents_are_filtered_packed_and_sharded(
    spark, run, read, documents, tmp_path
):
    make_df(
        spark, "item_id long, text string", [(1, generate_text(3, 20))]
    ).write.parquet(str(tmp_path / "benchmark"))
    run("judge-quality --documents ~/documents --output ~/judged")
    run("scan-licenses --documents ~/judged --output ~/scanned")
    run("deduplicate --documents ~/scanned --output ~/distinct")
    run("decontaminate --documents ~/distinct --benchmark ~/benchmark --output ~/clean")
    assert read("clean", "doc_id", "kept", "size(notices)") == [
        (0, True, 1),
        (1, True, 0),
        (4, False, 0),
    ]
    tokenizer_path = vocabulary_path("piece_bpe_32k.model")
    run(
        f"pack-sequences --documents ~/clean --tokenizer {tokenizer_path} --end-id 2 --output ~/sequences"
    )
    assert read("sequences", "sequence_id", "explode(doc_ids)") == [
        (0, 0),
        (0, 1),
        (0, 4),
    ]
    run("write-shards --documents ~/clean --shards 3 --stratum lang --output ~/shards")
    assert read("shards", "shard", "slot") == [(0, 0), (1, 0), (2, 0)]


def test_saved_models_label_and_score_documents(run, read, documents):
    run("train-language-id --documents ~/documents --model ~/languages")
    run(
        "identify-languages --documents ~/documents --model ~/languages --output ~/identified"
    )
    assert (
        read("identified", "doc_id", "lang_pred")[:4]
        == read("documents", "doc_id", "lang")[:4]
    )
    run(
        "train-language-model --documents ~/documents --model ~/model --rows 4096 --steps 1"
    )
    run("score-texts --documents ~/documents --model ~/model --output ~/scores")
    assert (
        read("scores", "n_known = n_tokens", "score > base_score") == [(True, True)] * 5
    )
