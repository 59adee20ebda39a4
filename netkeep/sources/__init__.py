"""Reading landed tables, CSV delivery and export, and publishing tables and views."""
