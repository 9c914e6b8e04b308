"""Writers for record tables: JSON lines, CSV and workbooks."""
