"""Composable DataFrame operators: ledger, wide ledger, pricing and pools.

Every operator takes DataFrames and plain arguments, returns a lazy DataFrame
and triggers no Spark action.
"""
