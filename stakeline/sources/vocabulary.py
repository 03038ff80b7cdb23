"""Header aliases and financial-owner phrases, configured in a manually maintained JSON file.

Publishers rename columns far more often than code is released, and the keyword list is a
judgement call that each study should be able to change.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

from stakeline.errors import MissingInputError, StakelineError
from stakeline.functions.text import snake_case_name
from stakeline.home_health import (
    ALL_FIELDS,
    FINANCIAL_PHRASES,
    PANEL_FIELDS,
    AUXILIARY_FIELDS,
    Field,
)
from stakeline.runtime import files


@dataclass(frozen=True)
class Vocabulary:
    """Phrases that identify a financial owner, and extra header aliases for known fields."""

    financial_phrases: Sequence[str] = FINANCIAL_PHRASES
    aliases: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _validate_string_list("financial_phrases", self.financial_phrases)
        if not isinstance(self.aliases, Mapping):
            raise ValueError("aliases must map field names to lists of headers")
        known_names = {
            spec.name
            for fields in (ALL_FIELDS | AUXILIARY_FIELDS).values()
            for spec in fields
        }
        for name, headers in self.aliases.items():
            if name not in known_names:
                raise ValueError(
                    f"{name!r} is not one of the fields {', '.join(sorted(known_names))}"
                )
            _validate_string_list(f"the aliases of {name}", headers)

    @property
    def fields(self) -> dict[str, list[Field]]:
        """The fields that the panel reads from each of its sources."""
        return self.extend(PANEL_FIELDS)

    def extend(
        self, fields_by_source: Mapping[str, Sequence[Field]]
    ) -> dict[str, list[Field]]:
        """Append the configured aliases to each field. Built-in aliases take precedence."""

        def add_aliases(spec: Field) -> Field:
            extra_aliases = map(snake_case_name, self.aliases.get(spec.name, ()))
            return replace(spec, aliases=(*spec.aliases, *extra_aliases))

        return {
            source: list(map(add_aliases, fields))
            for source, fields in fields_by_source.items()
        }


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a vocabulary from a JSON object with ``financial_phrases``, ``aliases`` or both."""
    if not files.exists(spark, path):
        raise MissingInputError(f"There is no vocabulary at {path}.")
    try:
        return Vocabulary(**files.read_marker(spark, path))
    except (TypeError, ValueError) as error:
        raise StakelineError(
            f"The vocabulary {path} cannot be used: {error}."
        ) from error


def _validate_string_list(label: str, values: object) -> None:
    is_list = isinstance(values, list | tuple)
    if not is_list or not all(
        isinstance(value, str) and value.strip() for value in values
    ):
        raise ValueError(f"{label} must be a list of texts that are not blank")


DEFAULT_VOCABULARY = Vocabulary()
