"""Jobs that process stored responses from the report service."""
