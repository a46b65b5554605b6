-- The lists of fields in field_lists (id, f) under the landing columns' names.
SELECT
    id, f[1] AS unique_key, f[2] AS created_date, f[3] AS closed_date, f[4] AS agency,
    f[5] AS agency_name, f[6] AS complaint_type, f[7] AS descriptor, f[8] AS location_type,
    f[9] AS incident_zip, f[10] AS incident_address, f[11] AS street_name,
    f[12] AS cross_street_1, f[13] AS cross_street_2, f[14] AS intersection_street_1,
    f[15] AS intersection_street_2, f[16] AS address_type, f[17] AS city, f[18] AS landmark,
    f[19] AS facility_type, f[20] AS status, f[21] AS due_date, f[22] AS resolution_description,
    f[23] AS resolution_action_updated_date, f[24] AS community_board, f[25] AS bbl,
    f[26] AS borough, f[27] AS x_coordinate_state_plane, f[28] AS y_coordinate_state_plane,
    f[29] AS open_data_channel_type, f[30] AS park_facility_name, f[31] AS park_borough,
    f[32] AS vehicle_type, f[33] AS taxi_company_borough, f[34] AS taxi_pick_up_location,
    f[35] AS bridge_highway_name, f[36] AS bridge_highway_direction, f[37] AS road_ramp,
    f[38] AS bridge_highway_segment, f[39] AS latitude, f[40] AS longitude, f[41] AS location
FROM field_lists
