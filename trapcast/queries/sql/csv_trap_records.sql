-- uses: csv_named_cells
-- Result and request lines that have a date and a place, read by their headers.
SELECT source, file_name, line_no,
    max(cell) FILTER (field_name = 'Id') AS id_text,
    max(as_date) FILTER (field_name = 'Date') AS obs_date,
    max(cell) FILTER (field_name = 'Address') AS address,
    max(cell) FILTER (field_name = 'Species') AS species,
    max(cell) FILTER (field_name = 'Block') AS block_text,
    max(cell) FILTER (field_name = 'Street') AS street,
    max(cell) FILTER (field_name = 'Trap') AS trap,
    max(cell) FILTER (field_name = 'AddressNumberAndStreet') AS address_number_and_street,
    max(as_decimal) FILTER (field_name = 'Latitude') AS latitude,
    max(as_decimal) FILTER (field_name = 'Longitude') AS longitude,
    max(cell) FILTER (field_name = 'AddressAccuracy') AS accuracy_text,
    try_cast(max(as_integer) FILTER (field_name = 'NumMosquitos') AS int) AS num_mosquitos,
    try_cast(max(as_integer) FILTER (field_name = 'WnvPresent') AS int) AS wnv_present
FROM (FROM csv_named_cells
      QUALIFY field_no = max(field_no) OVER (PARTITION BY source, file_name, field_name))
GROUP BY source, file_name, line_no
HAVING obs_date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
