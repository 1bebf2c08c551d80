"""Reading landed trip files and the tables of a trip database."""
