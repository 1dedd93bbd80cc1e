"""Settings shared by the feature and model jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TARGETS = ("top3", "win")

# Goings (track conditions) treated as a bad track by default: heavy and very heavy.
BAD_GOINGS = ("重", "不良")


@dataclass(frozen=True)
class FeatureConfig:
    """Configuration for the input year range, holdout year and prediction target.

    Attributes:
        start_year: first file year to load (inclusive).
        end_year: end of the file year range (exclusive).
        test_year: calendar year of the test split; earlier races form the training split.
        target: ``top3`` for a top-three finish, ``win`` for first place.
        bad_goings: goings treated as a bad track, spelled exactly as in the entries.
    """

    start_year: int = 2018
    end_year: int = 2023
    test_year: int = 2022
    target: str = "top3"
    bad_goings: Sequence[str] = BAD_GOINGS

    def __post_init__(self) -> None:
        object.__setattr__(self, "bad_goings", tuple(self.bad_goings))
        if self.target not in TARGETS:
            raise ValueError(
                f"target must be one of {', '.join(TARGETS)}, not {self.target!r}"
            )
        if self.start_year >= self.end_year:
            raise ValueError(
                f"start_year {self.start_year} must lie before end_year {self.end_year}"
            )

    @property
    def years(self) -> range:
        """The file years to load."""
        return range(self.start_year, self.end_year)

    def label(self) -> Column:
        """Return the label expression: 1 when ``finish`` meets the target, else 0."""
        finish = F.col("finish")
        return (finish <= 3 if self.target == "top3" else finish == 1).cast("int")

    def split_name(self) -> Column:
        """Return the split expression: ``train``, ``test`` or ``later``, based on the year of ``race_date``."""
        year = F.year("race_date")
        return (
            F.when(year < self.test_year, "train")
            .when(year == self.test_year, "test")
            .otherwise("later")
        )


DEFAULT_CONFIG = FeatureConfig()
