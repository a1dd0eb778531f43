"""Export staged rows in the text formats used by external systems: JSON Lines and array text."""
