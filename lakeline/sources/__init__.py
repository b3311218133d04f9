"""Reading inputs and writing the layer tables."""

from lakeline.sources.lakehouse import Lakehouse, shared_root
from lakeline.sources.inputs import read_input

__all__ = ["Lakehouse", "read_input", "shared_root"]
