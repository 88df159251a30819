SELECT file_id, craft_id, split, time_ms AS ut_ms,
       cells['npwd2372']::DOUBLE AS npwd2372, cells['npwd9104']::DOUBLE AS npwd9104,
       cells['npwd9230']::DOUBLE AS npwd9230, cells['npwd9517']::DOUBLE AS npwd9517, extras
FROM $csv_checked_lines WHERE feed = 'power' AND reason IS NULL
