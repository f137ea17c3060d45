import pandas as pd
import pytest


class JobOutputs:
    """A per-test output directory (``folder``) with helpers for reading what a job writes."""

    def __init__(self, path):
        self._path = path
        self.folder = str(path)

    def path(self, name: str) -> str:
        return str(self._path / name)

    def table(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(self.path(name))

    def splits(self) -> pd.DataFrame:
        """Read and concatenate the saved splits, adding a ``split`` column."""
        names = [path.name for path in (self._path / "splits").iterdir()]
        return pd.concat(
            self.table(f"splits/{name}").assign(split=name) for name in names
        )


@pytest.fixture
def outputs(tmp_path) -> JobOutputs:
    return JobOutputs(tmp_path / "outputs")
