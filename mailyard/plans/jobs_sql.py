"""DuckDB SQL stating what the stored-mail-table scan returns (view ``mail_rows``)."""

READ_MAIL_TABLE = """
SELECT id, person, folder, path, raw, imported_at FROM mail_rows WHERE raw IS NOT NULL
"""
