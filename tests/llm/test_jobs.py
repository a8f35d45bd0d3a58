"""Test running the corpus jobs through the CLI. The chat record is synthetic."""

import os

import pytest

from tallyline.cli import build_parser, run_job
from tallyline.llm import jobs

DOCS = "--docs={data}/documents.parquet"
LABELS = "--labels={data}/labels.parquet"
ENCODING = [
    "--output={own}/tokens",
    "--tokenizer={tokenizers}/byte_bpe_50k.json",
    "--end-id=50256",
]


@pytest.mark.parametrize(
    "job, options, column",
    [
        (jobs.identify_languages, [DOCS], "lang_pred"),
        (jobs.deduplicate, [DOCS, "--threshold=0.9"], "text"),
        (jobs.decontaminate, [DOCS, "--benchmark={data}/benchmark.parquet"], "text"),
        (jobs.score_quality, [DOCS, LABELS], "score"),
        (jobs.score_toxicity, [DOCS, LABELS], "evidence"),
        (
            jobs.score_fluency,
            [DOCS, "--learn-from=lang = 'en'", "--depth=2"],
            "bits_per_byte",
        ),
        (jobs.mix_corpus, [DOCS, "--weights", "src1=2", "src2=0.5"], "text"),
        (jobs.encode_corpus, [DOCS, *ENCODING], "first_token"),
        (
            jobs.find_neighbours,
            [
                "--vectors={data}/embeddings.parquet",
                "--queries={data}/embeddings.parquet",
            ],
            "rank",
        ),
        (jobs.format_chat_files, ["--files={own}/chats.jsonl"], "loss_spans"),
    ],
)
def test_job_saves_result(spark, small_data, tmp_path, job, options, column):
    (tmp_path / "chats.jsonl").write_text('{"prompt": "a", "completion": "b"}')
    paths = {
        "data": small_data,
        "own": tmp_path,
        "tokenizers": os.environ["TOKENIZER_DIR"],
    }
    arguments = [option.format(**paths) for option in [*options, "--save={own}/result"]]
    run_job(
        spark, build_parser().parse_args([job.__name__.replace("_", "-"), *arguments])
    )
    assert (
        spark.read.parquet(str(tmp_path / "result"))
        .where(f"{column} IS NOT NULL")
        .count()
        > 0
    )
