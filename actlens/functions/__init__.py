"""Column expressions shared by the jobs; all run inside the JVM."""

from actlens.functions.scalar import (
    binary_label,
    ipv4_to_long,
    linear_score,
    sigmoid,
    three_class_label,
    uniform_hash,
)
from actlens.functions.text import jvm_split, jvm_trim, tokenize

__all__ = [
    "binary_label", "ipv4_to_long", "linear_score", "sigmoid",
    "three_class_label", "uniform_hash", "jvm_split", "jvm_trim", "tokenize",
]
