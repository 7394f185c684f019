from cinedex.sources.tables import Catalogue, load_catalogue, read_table

__all__ = ["Catalogue", "load_catalogue", "read_table"]
