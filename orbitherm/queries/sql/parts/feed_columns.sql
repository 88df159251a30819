SELECT * FROM (VALUES
    ('saaf', ['ut_ms', 'sa', 'sx', 'sy', 'sz'], 5),
    ('dmop', ['ut_ms', 'subsystem'], 2),
    ('ftl', ['utb_ms', 'ute_ms', 'point_type', 'flagcomms'], 4),
    ('evtf', ['ut_ms', 'description'], 2),
    ('ltdata', ['ut_ms', 'sunmars_km', 'earth_range_km', 'sun_earth_deg', 'eclipse_min'], 2),
    ('power', ['ut_ms', 'npwd2372', 'npwd9104', 'npwd9230', 'npwd9517'], 2)
) AS feeds (feed, declared, n_required)
