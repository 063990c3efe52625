import re

from latecast import cli
from latecast.catalog import jobs
from latecast.sources.policy_index import PolicyIndex
from latecast.sources.tables import ORDER_COLUMNS, read_table
from tests.support import to_sorted_tuples


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(jobs()) and all(
        line.endswith(".") for line in lines
    )


def test_run_command_applies_job_params_and_rejects_unknown_ones(
    spark, small_dir, capsys
):
    assert (
        cli.main(
            [
                "run",
                "late_delivery_correlations",
                "--data-dir",
                small_dir,
                "--set",
                'columns=["slack_time"]',
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("slack_time") == 2
    assert (
        cli.main(
            ["run", "category_pareto", "--data-dir", small_dir, "--set", "colour=red"]
        )
        == 1
    )
    assert "does not take colour" in capsys.readouterr().err


def test_ingest_command_writes_training_history(spark, tmp_path, store, capsys):
    (tmp_path / "past.csv").write_text(
        f"{','.join(ORDER_COLUMNS)}\n966.0{',' * 14}12.5\n"
    )
    command = [
        "ingest",
        "--input",
        str(tmp_path / "past.csv"),
        "--store-dir",
        store.root.path,
        "--history-dir",
        str(tmp_path),
    ]
    assert cli.main(command) == 0 and cli.main(command) == 1
    assert to_sorted_tuples(
        read_table(spark, str(tmp_path), "deliveries"), "delivery_id", "delivery_cost"
    ) == [(966, 12.5)]
    capsys.readouterr()
    assert cli.main(["show", "--store-dir", store.root.path]) == 0
    assert capsys.readouterr().out.split() == [
        "orders",
        "orders_profile",
        "orders_quarantine",
    ]


def test_index_command_indexes_markdown_files_incrementally(
    spark, tmp_path, store, capsys
):
    policy_dir = tmp_path / "policies"
    policy_dir.mkdir()
    for files in (
        {"a.md": "# A\nkept", "b.md": "# B\nold", "c.txt": "ignored"},
        {"b.md": "# B\nnew"},
    ):
        for name, text in files.items():
            (policy_dir / name).write_text(text)
        assert (
            cli.main(
                ["index", "--input", str(policy_dir), "--store-dir", store.root.path]
            )
            == 0
        )
    assert re.findall(r"(\w+)\| +(\d)", capsys.readouterr().out) == [
        ("added", "2"),
        ("kept", "1"),
        ("rebuilt", "1"),
    ]
    assert to_sorted_tuples(PolicyIndex(store).chunks(), "chunk_text") == [
        ("[A]\n# A\nkept",),
        ("[B]\n# B\nnew",),
    ]
