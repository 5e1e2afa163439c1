"""Readers for the warehouse tables and the other inputs of the reports."""

from fleetledger.sources.tables import FineInputs, PartnerInputs, read_table

__all__ = ["FineInputs", "PartnerInputs", "read_table"]
