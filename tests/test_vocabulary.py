"""Tests for configuring column aliases and financial owner keywords with a vocabulary file."""

import json
from pathlib import Path

import pytest
from support import JAN, collect_sorted_rows

from stakeline import cli
from stakeline.errors import StakelineError
from stakeline.home_health import ENROLLMENTS, OWNERS, QUALITY
from stakeline.plans.backfill import import_snapshot_tables
from stakeline.plans.build import read_panel
from stakeline.runtime.small_tables import create_small_dataframe
from stakeline.sources.vocabulary import read_vocabulary


def test_build_applies_vocabulary_file(spark, project, tmp_path, capsys):
    def make_snapshot(**column_values: str):
        data_columns_ddl = "".join(f", {name} string" for name in column_values)
        metadata_columns_ddl = (
            "snapshot_date date, source_dataset_id string, row_ord bigint"
        )
        return create_small_dataframe(
            spark,
            [(JAN, "id", 0, *column_values.values())],
            metadata_columns_ddl + data_columns_ddl,
        )

    tables = {
        QUALITY: make_snapshot(ccn="1", care_stars_1_5="4"),
        OWNERS: make_snapshot(enrollment_id="E1", type_owner="BUYOUT FUND"),
        ENROLLMENTS: make_snapshot(enrollment_id="E1", ccn="1"),
    }
    import_snapshot_tables(project.store, tables)
    assert cli.main(["build", "--project", project.root]) == 1
    assert "vocabulary file" in capsys.readouterr().err

    vocabulary_path = tmp_path / "vocabulary.json"
    aliases = {"quality_star": ["Care Stars (1-5)"]}
    vocabulary_path.write_text(
        json.dumps({"financial_phrases": ["Buyout"], "aliases": aliases})
    )
    assert (
        cli.main(
            ["build", "--project", project.root, "--vocabulary", str(vocabulary_path)]
        )
        == 0
    )
    assert collect_sorted_rows(
        read_panel(project), "quality_star", "any_financial_owner"
    ) == [(4.0, True)]


def test_builtin_aliases_take_precedence_over_custom_aliases(spark):
    example_path = Path(__file__).parents[1] / "examples" / "vocabulary.json"
    fields = read_vocabulary(spark, str(example_path)).fields[QUALITY]
    assert {field.name: field.aliases for field in fields}["state"] == (
        "state",
        "state_cd",
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ('{"financial_phrases": "fund"}', "must be a list"),
        ('{"financial_phrases": [" "]}', "not blank"),
        ('{"aliases": {"stars": ["Stars"]}}', "not one of the fields"),
        ('{"aliases": ["Stars"]}', "must map field names"),
        ('{"phrases": []}', "phrases"),
        ("[", "cannot be used"),
    ],
)
def test_invalid_vocabulary_raises_descriptive_error(
    spark, tmp_path, content, complaint
):
    vocabulary_path = tmp_path / "vocabulary.json"
    vocabulary_path.write_text(content)
    with pytest.raises(StakelineError, match=complaint):
        read_vocabulary(spark, str(vocabulary_path))
