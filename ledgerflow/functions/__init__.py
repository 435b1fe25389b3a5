"""Column expressions shared by every job (types, parsing, signs, money)."""

from ledgerflow.functions.expressions import *
