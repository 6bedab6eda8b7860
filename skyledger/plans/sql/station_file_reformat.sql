FROM station_fields
