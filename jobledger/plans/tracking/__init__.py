"""Jobs that populate and maintain tracker sheets and generate recommendations for their owners."""
